"""Substring deduplication: remove passages that are exact or near duplicates of earlier text.

1. Compute a signature per MinHash band for every passage, using compact windows to emit one row every few words.
2. Link each window with a recurring signature to that signature's first occurrence. This resolves most windows.
3. Merge links with the same pair of texts and the same alignment into intervals, and verify every passage in them
   using the exact Jaccard similarity of its shingles.
4. A signature's first occurrence may be too dissimilar to the others, so compare the unmatched passages with each
   other by their full content. This ensures that no exact duplicate is missed.
5. If a window is still not fully covered by a span, group the distinct occurrences of its signature and look up each
   passage among all earlier ones. This recovers near duplicates that do not match the first occurrence.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.llm import partners, passages
from millpond.llm.frames import (
    arrow_type,
    document_key,
    hint_no_broadcast,
    map_texts,
    apply_text_updates,
    stored,
)
from millpond.llm.passages import PassageRule

# Merge links within chunks of this many words to limit the size of the gaps included in an excerpt.
_CHUNK_WORDS = 1024


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages that duplicate an earlier passage from each `text`, and add a `removed_spans` column.

    Words are split on ASCII whitespace, and A-Z are compared as lowercase. A passage is earlier if it has a smaller
    doc_id or entirely precedes the other in the same text. Matches are trimmed to their shared shingles, overlaps are
    merged, and spans of at least `rule.words` words are removed. Each span is reported as (start, end, source_id),
    using zero-based, end-exclusive word offsets. If present, `n_chars` is updated where the text changes.

    All rows and their other columns are preserved, even if the text becomes empty. Rows with a null text or doc_id
    are excluded from matching and left unchanged. Duplicate rows count as one document and get the same result.
    Texts are never truncated, and empty input produces an empty result.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    windows = _find_recurring_windows(texts, rule)
    match_results = _verify_candidates(texts, _find_candidates(windows, rule), rule)
    spans = match_results.select("document", F.explode("spans").alias("span")).union(
        _find_exact_duplicates(match_results, rule)
    )
    spans = spans.union(
        _find_near_duplicates(
            _find_unresolved_windows(texts, windows, match_results, rule), rule
        )
    )
    spans_by_doc = stored(
        spans.groupBy("document").agg(F.collect_set("span").alias("spans"))
    )

    affected_text = F.when(F.col("spans").isNotNull(), F.col("text"))
    deduped = map_texts(
        partial(passages.cut_spans, rule=rule),
        passages.CUT_TYPE,
        affected_text,
        "spans",
    )
    return apply_text_updates(
        docs,
        spans_by_doc,
        deduped.text,
        {"removed_spans": F.coalesce(deduped.spans, F.array())},
    )


def _find_recurring_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return windows with a non-unique signature. Salted windows are known to recur and need not be co-located."""
    signatures = texts.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        partial(passages.sign_passages, rule=rule), passages.WINDOW_SCHEMA
    )
    window_spec = Window.partitionBy("signature", "salt").orderBy(
        "doc_id", "root_and_reach"
    )
    ranked = signatures.withColumns(
        {
            "place": F.row_number().over(window_spec),
            "next": F.lead("salt").over(window_spec),
        }
    )
    is_first = ((F.col("salt") == 0) & (F.col("place") == 1)).alias("is_first")
    recurring = ranked.filter("recurs or place > 1 or next is not null")
    return stored(
        recurring.select(
            "signature", "doc_id", "root_and_reach", "bytes_from_and_length", is_first
        )
    )


def _extract_bits(column_name: str, offset: int, bit_count: int) -> Column:
    return (
        F.shiftright(column_name, offset).bitwiseAND((1 << bit_count) - 1).cast("int")
    )


def _find_candidates(windows: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each document's candidate windows, with the byte range of the earlier text to verify them against."""
    root = _extract_bits("root_and_reach", 32, 31)
    bytes_from = _extract_bits("bytes_from_and_length", 32, 31)
    first_occurrences = windows.filter("is_first").select(
        "signature",
        F.col("doc_id").alias("source_id"),
        root.alias("source_root"),
        bytes_from.alias("bytes_from"),
        (bytes_from + _extract_bits("bytes_from_and_length", 0, 31)).alias("bytes_to"),
    )
    is_cross_doc = F.col("doc_id") != F.col("source_id")
    shift = root - F.col("source_root")
    links = (
        windows.filter("not is_first")
        .join(hint_no_broadcast(first_occurrences), "signature")
        .filter(is_cross_doc | (shift != 0))
    )
    intervals = links.groupBy(
        "doc_id", "source_id", shift.alias("shift"), F.floor(root / _CHUNK_WORDS)
    ).agg(
        F.collect_set("root_and_reach").alias("windows"),
        F.greatest(F.min("source_root") - rule.shingles + 1, F.lit(0)).alias(
            "first_word"
        ),
        F.min("bytes_from").alias("bytes_from"),
        (F.max("bytes_to") - F.min("bytes_from")).alias("bytes_length"),
    )
    aligned_at = (
        F.col("shift") + F.when(is_cross_doc, F.col("first_word")).otherwise(0)
    ).alias("aligned_at")
    bytes_length = F.when(is_cross_doc, F.col("bytes_length")).alias("bytes_length")
    return stored(
        intervals.select(
            "doc_id", "windows", aligned_at, "source_id", "bytes_from", bytes_length
        )
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return (document, spans, unmatched) for documents with candidates. Only source excerpts are shuffled to them."""
    excerpt = F.substring(
        F.col("text").cast("binary"), F.col("bytes_from") + 1, F.col("bytes_length")
    )
    candidate = F.struct("windows", "aligned_at", "source_id", excerpt.alias("excerpt"))
    candidates_by_doc = (
        candidates.alias("own")
        .join(texts.alias("source"), F.col("own.source_id") == F.col("source.doc_id"))
        .select("own.doc_id", candidate.alias("candidate"))
        .groupBy("doc_id")
        .agg(F.collect_set("candidate").alias("candidates"))
    )
    match_results = map_texts(
        partial(passages.verify_candidates, rule=rule),
        passages.VERDICTS_TYPE,
        "text",
        "candidates",
    )
    verified = texts.join(candidates_by_doc, "doc_id").select(
        document_key(), match_results.alias("verdicts")
    )
    return stored(verified.select("document", "verdicts.*"))


def _find_exact_duplicates(match_results: DataFrame, rule: PassageRule) -> DataFrame:
    """Return (document, span) for unmatched passages that are identical to an earlier unmatched passage."""
    unmatched = match_results.select("document", F.inline("unmatched"))
    position = F.struct("document.doc_id", "start")
    first_occurrences = unmatched.groupBy("hash").agg(
        F.min(position).alias("source"), F.count("*").alias("holders")
    )
    source_end = F.struct(
        "source.doc_id", (F.col("source.start") + rule.words).alias("start")
    )
    span = F.struct(
        "start",
        (F.col("start") + rule.words).alias("end"),
        F.col("source.doc_id").alias("source_id"),
    )
    duplicates = unmatched.join(
        hint_no_broadcast(stored(first_occurrences.filter("holders > 1"))), "hash"
    ).filter(position >= source_end)
    return duplicates.select("document", span.alias("span"))


def _find_unresolved_windows(
    texts: DataFrame, windows: DataFrame, match_results: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return all windows, with their shingles, for signatures with a later window not covered by a verified span."""
    root = _extract_bits("root_and_reach", 32, 31)
    start = root - _extract_bits("root_and_reach", 16, 16)
    end = root - _extract_bits("root_and_reach", 0, 16) + rule.words
    verified_spans = match_results.select("document.*", "spans").dropDuplicates(
        ["doc_id", "text_hash"]
    )
    later_windows = windows.filter("not is_first").join(
        hint_no_broadcast(verified_spans), "doc_id"
    )
    unresolved = later_windows.filter(
        ~F.exists("spans", lambda span: (span.start <= start) & (end <= span.end))
    )
    windows_by_doc = stored(
        windows.join(
            hint_no_broadcast(stored(unresolved.select("signature").distinct())),
            "signature",
        )
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("signature", "root_and_reach")).alias("windows"))
    )
    spans_by_text_hash = F.map_from_entries(
        F.collect_list(F.struct("text_hash", "spans"))
    ).alias("by_text")
    text_hash = document_key().text_hash.alias("text_hash")
    spans = F.try_element_at("by_text", text_hash).alias("spans")
    return (
        texts.join(hint_no_broadcast(windows_by_doc), "doc_id")
        .join(
            hint_no_broadcast(verified_spans.groupBy("doc_id").agg(spans_by_text_hash)),
            "doc_id",
            "left",
        )
        .select(
            F.col("doc_id").cast("long"),
            text_hash,
            F.col("text").alias("text"),
            "windows",
            spans,
        )
        .mapInArrow(partial(partners.read_windows, rule=rule), partners.HOLDER_SCHEMA)
    )


def _find_near_duplicates(occurrences: DataFrame, rule: PassageRule) -> DataFrame:
    """Return (document, span) for matches within each signature, using only the first of any identical occurrences."""
    sorted_occurrences = occurrences.repartition("signature").sortWithinPartitions(
        *partners.HOLDER_ORDER
    )
    match_partition = partial(
        partners.match_holders, rule=rule, result=arrow_type(partners.MATCH_SCHEMA)
    )
    return stored(sorted_occurrences.mapInArrow(match_partition, partners.MATCH_SCHEMA))
