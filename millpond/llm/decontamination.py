"""Detect benchmark passages in training data with a prefix-filtered set join (Chaudhuri, Ganti and Kaushik, 2006).

A window of a benchmark item is represented as a set of (shingle, offset) pairs. A document that contains t of its n
shingles must contain one of any n - t + 1, so only that prefix of the rarest shingles is joined with the corpus. Length
and position filters then discard candidates where the window cannot fit, and the rest are verified word for word.

The corpus is scanned once. A `ShingleBloomFilter` drops text that cannot match during the scan, and the remaining
passages are deduplicated before the join, so each is joined once however many documents share it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.llm.frames import (
    ascii_lower,
    document_key,
    hint_no_broadcast,
    stored,
    anti_join_documents,
)
from millpond.llm.sieve import ContainmentRule, ShingleBloomFilter

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 13,
    min_containment: float = 1.0,
    shingle_words: int = 3,
) -> DataFrame:
    """Find the words in `docs` (doc_id, text) that overlap with benchmark `items` (item_id, text).

    Returns one row per input row: doc_id, n_words, hit_words (zero-based positions), item_ids and its `document_key`.

    Words are delimited by ASCII punctuation, whitespace and control characters, and A-Z are lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if shorter. It matches a span of the same length that
    has at least `min_containment` of its shingles at the same offsets; 1 requires an exact match. Every word in a
    matching span counts as a hit.

    Null texts have no words, on either side. Duplicate documents are preserved in the result, and duplicate items count
    once. An item with a null id produces hits but is omitted from item_ids. Other columns are ignored. Texts are never
    truncated. Empty `docs` gives an empty result, and empty `items` gives no hits.
    """
    if min(window_words, shingle_words) < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "window_words and shingle_words must be at least 1, and min_containment in (0, 1]"
        )
    windows = stored(_build_item_windows(items, window_words))
    distinct_windows = windows.select("window", "length").distinct()
    bloom_filter = ShingleBloomFilter.of(
        distinct_windows, ContainmentRule(shingle_words, min_containment)
    )
    scanned = stored(
        docs.select(
            document_key(), bloom_filter.suspects("text").alias("found")
        ).select("document", "found.*")
    )
    candidates = scanned.select("document", F.inline("passages")).withColumn(
        "passage_id", F.sha2("passage", 256)
    )

    matches = _find_window_matches(
        stored(candidates.select("passage_id", "passage").distinct()),
        distinct_windows,
        bloom_filter,
    )
    passage_hits = (
        matches.join(hint_no_broadcast(windows.drop("length")), "window")
        .groupBy("passage_id")
        .agg(
            F.array_distinct(
                F.flatten(F.collect_set(F.expr("sequence(start, start + length - 1)")))
            ).alias("hits"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    document_hits = (
        candidates.select("document", "start", "passage_id")
        .join(hint_no_broadcast(stored(passage_hits)), "passage_id")
        .groupBy("document")
        .agg(
            F.flatten(
                F.collect_set(F.transform("hits", lambda hit: hit + F.col("start")))
            ).alias("hit_words"),
            F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
        )
    )
    sorted_arrays = (
        F.sort_array(F.coalesce(name, F.array())).alias(name)
        for name in ("hit_words", "item_ids")
    )
    joined = scanned.join(hint_no_broadcast(document_hits), "document", "left")
    return joined.select("document.doc_id", "n_words", *sorted_arrays, "document")


def is_contaminated(words_per_hit: int = 20) -> Column:
    """Return a predicate for `find_contamination` rows that have hits, at least one per `words_per_hit` words."""
    hit_count = F.size("hit_words").cast("long")
    return (hit_count > 0) & (hit_count * words_per_hit >= F.col("n_words"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = 13, words_per_hit: int = 20
) -> DataFrame:
    """Drop contaminated rows, preserving all columns. Duplicate rows are either all kept or all dropped."""
    hits = find_contamination(docs, items, window_words)
    return anti_join_documents(
        docs,
        stored(
            hits.filter(is_contaminated(words_per_hit)).select("document").distinct()
        ),
    )


def _build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD_PATTERN), 0)
    length = F.least(F.size("words"), F.lit(window_words))
    return (
        items.select("item_id", words.alias("words"))
        .filter(F.size("words") > 0)
        .select(
            "*",
            F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias(
                "start"
            ),
        )
        .select(
            "item_id",
            F.array_join(F.slice("words", "start", length), " ").alias("window"),
            length.alias("length"),
        )
        .distinct()
    )


def _find_window_matches(
    passages: DataFrame, windows: DataFrame, bloom_filter: ShingleBloomFilter
) -> DataFrame:
    """Return (passage_id, start, window, length) for every occurrence of a window in a passage."""
    rule = bloom_filter.containment
    max_length = max(bloom_filter.lengths, default=1)

    def lookup_by_length(func: Callable[[int], int]) -> Column:
        return F.lit([func(length) for length in range(1, max_length + 1)])[
            F.col("length") - 1
        ]

    width = lookup_by_length(rule.width)
    num_shingles = lookup_by_length(rule.shingles)
    min_overlap = lookup_by_length(rule.needed)
    offsets = F.sequence(F.lit(0), num_shingles - 1)
    shingles = _extract_passage_shingles(
        passages,
        sorted({rule.width(length) for length in bloom_filter.lengths}),
        max_length,
    )

    rarest_first = Window.partitionBy("window").orderBy(
        F.col("count").asc_nulls_first(), "offset"
    )
    prefixes = (
        windows.select(
            "*",
            F.split("window", " ").alias("words"),
            F.explode(offsets).alias("offset"),
        )
        .withColumn("shingle", F.xxhash64(F.slice("words", F.col("offset") + 1, width)))
        .join(hint_no_broadcast(shingles.groupBy("shingle").count()), "shingle", "left")
        .withColumn("rarity_rank", F.row_number().over(rarest_first))
        .filter(
            (F.col("rarity_rank") <= num_shingles - min_overlap + 1)
            & F.col("count").isNotNull()
        )
    )

    start = F.col("position") - F.col("offset")
    is_long_enough = F.col("passage_words") >= F.col("length")
    is_in_bounds = (start >= 0) & (start + F.col("length") <= F.col("passage_words"))

    def matches_at_offset(offset: Column) -> Column:
        passage_shingle = F.slice(
            "context", start - F.col("context_start") + offset + 1, width
        )
        return passage_shingle == F.slice("words", offset + 1, width)

    is_match = F.when(
        is_long_enough & is_in_bounds,
        F.size(F.filter(offsets, matches_at_offset)) >= min_overlap,
    )
    matches = shingles.join(hint_no_broadcast(prefixes), "shingle").filter(is_match)
    return matches.select("passage_id", start.alias("start"), "window", "length")


def _extract_passage_shingles(
    passages: DataFrame, widths: list[int], max_length: int
) -> DataFrame:
    """Return every shingle of the passages, with enough context words to cover any window that contains it."""
    position = F.col("position")
    width = F.col("width")
    context_start = F.greatest(position + width - max_length, F.lit(0))
    return (
        passages.select("passage_id", F.split("passage", " ").alias("words"))
        .select("*", F.explode(F.lit(widths).cast("array<int>")).alias("width"))
        .filter(F.size("words") >= width)
        .select(
            "*",
            F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("position"),
        )
        .select(
            "passage_id",
            F.size("words").alias("passage_words"),
            "position",
            F.xxhash64(F.slice("words", position + 1, width)).alias("shingle"),
            context_start.alias("context_start"),
            F.slice(
                "words", context_start + 1, position + max_length - context_start
            ).alias("context"),
        )
    )
