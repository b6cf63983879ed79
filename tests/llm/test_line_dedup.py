import random
from collections import Counter, defaultdict

import pytest

from millpond.llm import queries
from millpond.llm.line_dedup import ShortRunRule, remove_repeated_lines, winnow
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset


def get_line_windows(text, widths):
    non_blank = [
        (line_no, line.strip(" \t\r"))
        for line_no, line in enumerate(text.split("\n"))
        if line.strip(" \t\r")
    ]
    return [
        zip(*non_blank[start : start + width])
        for width in widths
        for start in range(len(non_blank) - width + 1)
    ]


def deduplicate_lines_brute_force(docs, min_lines, short_runs=ShortRunRule()):
    """Remove previously seen line windows and return (cleaned text, removed line numbers) keyed by doc_id."""
    seen = set()
    cleaned = {}
    doc_ids_by_window = defaultdict(set)
    widths = range(1 if short_runs else min_lines, min_lines + 1)
    for doc_id, text in docs:
        for _, window in get_line_windows(text, widths):
            doc_ids_by_window[window].add(doc_id)
    for doc_id, text in sorted(docs):
        lines, removed = text.split("\n"), set()
        for line_numbers, window in get_line_windows(text, widths):
            if window in seen and (
                len(window) == min_lines
                or sum(map(len, window)) >= short_runs.chars
                or len(doc_ids_by_window[window]) >= short_runs.documents
            ):
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        cleaned[doc_id] = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        ), sorted(removed)
    return cleaned


@pytest.mark.parametrize(
    "short_runs", [None, ShortRunRule(), ShortRunRule(chars=14, documents=45)]
)
@pytest.mark.parametrize(("min_lines", "distinct_lines"), [(1, 400), (3, 9), (5, 3)])
def test_winnowing_matches_brute_force(spark, min_lines, distinct_lines, short_runs):
    rng = random.Random(min_lines)
    lines = [f"line é{n}" for n in range(distinct_lines)] + [
        "",
        " \t",
        "line é0\r",
        "  line é1",
    ]
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in rng.sample(range(-50, 50), 60)
    ]
    docs += [
        (60, docs[0][1]),
        (61, "same\n" * 40),
        (62, "\n".join(f"long {n % 9000}" for n in range(10_000))),
    ]

    cleaned = remove_repeated_lines(
        table(spark, docs), min_lines, short_runs=short_runs
    ).collect()
    assert {
        row.doc_id: (row.text, row.removed_lines) for row in cleaned
    } == deduplicate_lines_brute_force(docs, min_lines, short_runs)


def test_removes_long_or_frequent_duplicates_and_keeps_incidental_matches(spark):
    paragraph = "a paragraph of many words " * 10
    couplet = "the first half of a couplet\n\nand the second half of it"
    docs = [
        (1, paragraph),
        (2, paragraph),
        (3, f"top\n{paragraph}\nYes."),
        (4, couplet),
        (5, f"Yes.\n{couplet}"),
    ]
    docs += [(n, f"page {n}\nShare this") for n in range(10, 20)]
    expected = {
        1: paragraph,
        2: "",
        3: "top\nYes.",
        4: couplet,
        5: "Yes.",
        10: "page 10\nShare this",
    }
    cleaned = remove_repeated_lines(table(spark, docs)).collect()
    assert {row.doc_id: row.text for row in cleaned} == expected | {
        n: f"page {n}" for n in range(11, 20)
    }


def test_preserves_edge_case_rows_and_extra_columns(spark):
    repeated_lines = "a\nb\nc"
    rows = [
        (2, repeated_lines, 99),
        (2, repeated_lines, 99),
        (3, f"top\n{repeated_lines}\nend", 99),
        (4, repeated_lines, None),
        (5, None, None),
        (6, "", 0),
    ]
    rows += [(None, "x\ny\nz", 5), (7, "x\n\ny\nz\n", 7)]
    cleaned = remove_repeated_lines(
        with_conflicting_columns(table(spark, rows, f"{DOCS_SCHEMA}, n_chars long"))
    ).collect()
    expected = [*rows[:2], (3, "top\nend", 7), (4, "", 0), *rows[4:7], (7, "", 0)]
    assert Counter(row[:3] for row in cleaned) == Counter(expected)
    assert_conflicting_columns_preserved(cleaned)


def test_winnowing_has_expected_fingerprint_density(spark):
    fingerprints_df = winnow(
        table(spark, [(1, "\n".join(map(str, range(2000))))]), window=7
    )
    assert fingerprints_df.count() == pytest.approx(2000 * 2 / (7 + 1), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    docs = (
        queries.read_corpus_table(spark, f"{data_root}/sf0.01", "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (doc_id, text, len(removed))
        for doc_id, (text, removed) in deduplicate_lines_brute_force(docs, 3).items()
    )
    assert (
        to_multiset(queries.deduplicated_lines(spark, f"{data_root}/sf0.01"))
        == expected
    )
