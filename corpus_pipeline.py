"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the corpus tables. Every stage
except the last preserves the input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from millpond.llm import queries
from millpond.llm.decontamination import drop_contaminated
from millpond.llm.frames import materialize_to
from millpond.llm.line_dedup import remove_repeated_lines
from millpond.llm.packing import pack_pieces
from millpond.llm.simhash import drop_near_duplicates
from millpond.llm.toxicity import drop_toxic
from millpond.session import build_session
from millpond.storage import files
from millpond.storage.workspace import create_scratch_folder, scratch_scope


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a nearest-neighbour classifier labels toxic. Null and empty texts are kept."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later duplicates of line sequences and update n_chars. Rows are kept even if their text becomes empty."""
    return remove_repeated_lines(docs, listed_in=None)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per SimHash cluster. Null and empty texts form one cluster, as do duplicate rows."""
    return drop_near_duplicates(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_MAX_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null and empty texts are kept."""
    benchmark_df = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, benchmark_df, queries.BENCHMARK_WINDOW_WORDS, queries.WORDS_PER_HIT
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and position. Null or empty text yields only EOS."""
    packed_df = pack_pieces(queries.tokenize_documents(docs), queries.SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each stage writes a Parquet table under its own name, which the next one reads.

    Output goes to `work_dir`, or to a scratch directory by default. Reruns in the same `work_dir` skip completed stages.
    """
    work_dir = work_dir or create_scratch_folder(spark, "stages")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not files.exists(spark, f"{work_dir}/{name}"):
            with scratch_scope():
                materialize_to(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("corpus", help="the folder of the corpus tables")
    parser.add_argument("work", help="a shared folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("millpond corpus pipeline"), args.corpus, args.work)
