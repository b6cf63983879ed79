"""Queries that run each corpus operator over a full table, using the same settings as the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.llm import (
    decontamination,
    packing,
    quality,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from millpond.llm.line_dedup import remove_repeated_lines
from millpond.llm.neighbours import nearest_neighbours
from millpond.llm.substring_dedup import remove_repeated_passages
from millpond.llm.tokens import tokenize_into_pieces
from millpond.sources.tables import table_path
from millpond.storage.workspace import create_scratch_folder

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}

SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE = 4, 4
BENCHMARK_WINDOW_WORDS, WORDS_PER_HIT = 13, 20
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096
URL_RULES = [
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs`, excluding the labels of the 20% holdout set."""
    return toxicity.fit_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", _is_toxicity_holdout())
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces, each with a checksum of its ids. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near duplicates of an earlier passage from each document."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    removed_words = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduped_df.select(
        "doc_id", "text", removed_words.alias("removed_words"), "removed_spans"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the ID of the first document in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(
        docs, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for every 50th embedding, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages")
    classified_df = url_filter.classify_urls(
        pages, url_filter.create_rules_df(spark, URL_RULES)
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a 4096-token training sequence."""
    pieces = tokenize_documents(read_corpus_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of three or more lines from each document, or of fewer lines if long or widely shared."""
    deduped_df = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed_lines")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the supporting terms and labelled examples."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = toxicity.score_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir)
    )
    return scored_df.select(
        *_prediction_columns(_is_toxicity_holdout()), "terms", "evidence"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by benchmark 13-grams, and summarise the matching items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination_df = decontamination.find_contamination(
        docs, items, BENCHMARK_WINDOW_WORDS
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        decontamination.is_contaminated(WORDS_PER_HIT).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to Zstandard WARC files with payload deduplication, then read back the record metadata."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    return warc.read_archives(spark, archive_dir).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, holding out a third of the labels from training."""
    is_holdout = _fold_id(3) == 1
    labels = _read_training_labels(spark, data_dir, "quality", is_holdout)
    return quality.score_quality(
        read_corpus_table(spark, data_dir, "documents"), labels
    ).select(*_prediction_columns(is_holdout))


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _is_toxicity_holdout() -> Column:
    return _fold_id(5) == 0


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_holdout)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _prediction_columns(is_holdout: Column) -> list[Column | str]:
    return [
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    ]
