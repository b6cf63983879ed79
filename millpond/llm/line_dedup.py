"""Deduplicate runs of lines by winnowing over line hashes (Schleimer, Wilkerson and Aiken, 2003).

Every window of `min_lines` lines selects its minimum line hash as a fingerprint, so two identical runs of that length
always select the same one. Positions with the same fingerprint are joined, and each match is extended in both
directions to the windows that selected it. A longer run is the union of its windows. Each occurrence is compared only
with the first, so a run that appears in a third of all documents costs no more than any other lines.

A line may be a whole paragraph, and boilerplate is often a single line. All runs shorter than a window are therefore
fingerprinted too, and filtered by character count and document frequency.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.llm.frames import (
    document_key,
    hint_no_broadcast,
    apply_text_updates,
    stored,
)


@dataclass(frozen=True)
class ShortRunRule:
    """Thresholds that rule out coincidental matches between short runs of lines.

    A repeated run is a duplicate if it has at least `chars` characters or appears in at least `documents` documents.
    """

    chars: int = 40
    documents: int = 10


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    listed_in: str | None = "removed_lines",
    short_runs: ShortRunRule | None = ShortRunRule(),
) -> DataFrame:
    """Remove duplicate runs of lines from `text`, keeping the first occurrence in the corpus.

    Duplicate runs of at least `min_lines` lines are always removed, and shorter ones only if they satisfy `short_runs`.

    Occurrences are ordered by doc_id, nulls first, then by line number. Lines are split on "\\n", trimmed of spaces,
    tabs and "\\r", and compared by 64-bit hash. Blank lines neither count towards nor interrupt a run, and those inside
    a removed run are removed with it. The column named by `listed_in` holds the zero-based numbers of the removed
    lines, and `n_chars`, if present, is updated where the text changes.

    All rows and other columns are preserved, even if a text becomes empty. Null texts stay null. Duplicate rows count
    as one document and get the same result; different texts with the same doc_id are ordered by their hash.
    Texts are never truncated, and empty input gives an empty result.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    fingerprints = stored(winnow(docs, min_lines))
    repeated_fingerprints = stored(
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    runs = stored(
        _extend_matches(
            fingerprints.join(hint_no_broadcast(repeated_fingerprints), "fingerprint"),
            min_lines,
        )
    )

    position = F.struct("document", "first_line")
    run_stats = runs.groupBy("run").agg(
        F.min(position).alias("first_place"), F.count("*").alias("count")
    )
    duplicates = runs.join(
        hint_no_broadcast(stored(run_stats.filter("count > 1"))), "run"
    ).filter(position > F.col("first_place"))
    duplicates = duplicates.select("document", "first_line", "last_line")
    if short_runs and min_lines > 1:
        duplicates = duplicates.union(
            _find_short_repeats(docs, min_lines - 1, short_runs)
        )
    removals = (
        duplicates.select(
            "document", F.explode(F.sequence("first_line", "last_line")).alias("line")
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )
    lines = F.col("lines")
    new_cols = {listed_in: F.coalesce(lines, F.array())} if listed_in else {}
    return apply_text_updates(
        docs,
        stored(removals),
        F.when(lines.isNotNull(), _remove_lines(F.col("text"), lines)),
        new_cols,
    )


def winnow(docs: DataFrame, window: int) -> DataFrame:
    """Return one row (document, fingerprint, context) for each line that is the leftmost minimum of some window.

    The context holds the (hash, number, chars) of all lines in the windows that selected it.
    """
    texts = _extract_non_blank_lines(docs).filter(F.size("lines") >= window)

    starts = F.sequence(F.lit(0), F.size("lines") - window)
    minima = F.transform(
        starts, lambda start: F.array_min(F.slice("lines", start + 1, window))
    )
    texts = texts.select("*", F.explode(F.array(minima)).alias("minima"))
    changes = F.filter(
        starts,
        lambda start: ~F.get("minima", start).eqNullSafe(F.get("minima", start - 1)),
    )
    texts = texts.select("*", F.explode(F.array(changes)).alias("changes"))

    def build_fingerprint(start: Column, index: Column) -> Column:
        num_windows = F.coalesce(F.get("changes", index + 1), F.size("minima")) - start
        context = F.slice("lines", start + 1, num_windows + window - 1)
        return F.struct(
            F.get("minima", start).hash.alias("fingerprint"), context.alias("context")
        )

    return texts.select("document", F.inline(F.transform("changes", build_fingerprint)))


def _extract_non_blank_lines(docs: DataFrame) -> DataFrame:
    """Return (document, lines), where `lines` holds the (hash, number, chars) of each non-blank line."""

    def build_line_struct(line: Column, index: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"),
            index.alias("number"),
            F.length(line).alias("chars"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    non_blank = F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line.chars > 0
    )
    # Explode a single-element array so the optimizer does not inline and recompute the expression at every use.
    return docs.select(document_key(), F.explode(F.array(non_blank)).alias("lines"))


def _find_short_repeats(
    docs: DataFrame, max_lines: int, rule: ShortRunRule
) -> DataFrame:
    """Return (document, first_line, last_line) for duplicate runs of up to `max_lines` lines that satisfy `rule`.

    The first occurrence of each run is excluded.
    """

    def build_run_struct(lines: Column) -> Column:
        return F.struct(
            F.xxhash64(lines.hash).alias("run"),
            (
                F.aggregate(lines.chars, F.lit(0), lambda total, chars: total + chars)
                >= rule.chars
            ).alias("is_long"),
            lines[0].number.alias("first_line"),
            F.element_at(lines, -1).number.alias("last_line"),
        )

    def build_runs_at(_: Column, start: Column) -> Column:
        widths = F.sequence(
            F.lit(1), F.least(F.lit(max_lines), F.size("lines") - start)
        )
        return F.transform(
            F.transform(widths, lambda width: F.slice("lines", start + 1, width)),
            build_run_struct,
        )

    runs = stored(
        _extract_non_blank_lines(docs).select(
            "document", F.inline(F.flatten(F.transform("lines", build_runs_at)))
        )
    )
    position = F.struct("document", "first_line")
    per_document = runs.groupBy("run", "is_long", "document").agg(
        F.min("first_line").alias("first_line"), F.count("*").alias("count")
    )
    run_stats = per_document.groupBy("run", "is_long").agg(
        F.min(position).alias("first_place"),
        F.sum("count").alias("count"),
        F.count("*").alias("documents"),
    )
    eligible = run_stats.filter("count > 1").filter(
        F.col("is_long") | (F.col("documents") >= rule.documents)
    )
    duplicates = runs.join(
        hint_no_broadcast(stored(eligible.select("run", "first_place"))), "run"
    ).filter(position > F.col("first_place"))
    return duplicates.select("document", "first_line", "last_line")


def _extend_matches(matches: DataFrame, window: int) -> DataFrame:
    """Expand each matched line to every full window in its context, returning each run's hash and line range."""
    starts = F.sequence(F.lit(1), F.size("context") - window + 1)
    windows = F.transform(starts, lambda start: F.slice("context", start, window))
    return matches.select("document", F.explode(windows).alias("lines")).select(
        "document",
        F.xxhash64("lines.hash").alias("run"),
        F.col("lines")[0].number.alias("first_line"),
        F.col("lines")[window - 1].number.alias("last_line"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
