from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millpond.llm import partners, queries
from millpond.llm.arrays import sizes_to_offsets
from millpond.llm.compact_windows import build_compact_windows, join_windows
from millpond.llm.frames import arrow_type
from millpond.llm.passages import PassageRule, compare
from millpond.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    RandomTextGenerator,
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)


def split_words(text):
    return (text or "").encode().lower().split()


def get_ngrams(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def assert_complete_and_sound(docs, cleaned, rule):
    """Assert that exact duplicates of earlier passages are removed, and every removed word is in a similar passage."""
    removed = {
        row.doc_id: {
            pos for span in row.removed_spans for pos in range(span.start, span.end)
        }
        for row in cleaned
    }
    first_occurrence = {}
    shingle_index = defaultdict(list)
    for doc_id, text in sorted(docs):
        words, removable = split_words(text), set()
        for start, passage in enumerate(get_ngrams(words, rule.words)):
            positions, shingles = range(start, start + rule.words), frozenset(
                get_ngrams(passage, rule.shingle_words)
            )
            first_id, first_start = first_occurrence.setdefault(
                passage, (doc_id, start)
            )
            if (first_id, first_start + rule.words) <= (doc_id, start):
                assert removed[doc_id].issuperset(positions), (doc_id, start)
            if (first_id, first_start) != (doc_id, start):
                removable.update(positions)
                continue
            if not removable.issuperset(removed[doc_id].intersection(positions)):
                candidates = {
                    candidate
                    for shingle in shingles
                    for candidate in shingle_index[shingle]
                }
                if any(
                    len(shingles & candidate)
                    >= rule.similarity * len(shingles | candidate)
                    for candidate in candidates
                ):
                    removable.update(positions)
            for shingle in shingles:
                shingle_index[shingle].append(shingles)
        assert removed[doc_id] <= removable, doc_id


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), max_size=4), st.integers(1, 8)
)
def test_joined_windows_assign_one_minhash_signature_per_passage(texts, length):
    tokens = np.array(sum(texts, []), np.uint64)
    offsets = sizes_to_offsets(np.array([len(text) for text in texts], int))
    hash_arrays = [tokens, tokens * np.uint64(7) % np.uint64(10)]
    windows_per_hash = [
        build_compact_windows(hashes, offsets[:-1], offsets[1:], length)
        for hashes in hash_arrays
    ]
    windows, signatures = join_windows(tokens, windows_per_hash)

    covered_starts = []
    minima_by_signature = defaultdict(set)
    for first, last, root, signature in zip(*windows, signatures):
        for start in range(first, last + 1):
            min_positions = [
                start + hashes[start : start + length].argmin()
                for hashes in hash_arrays
            ]
            assert root == min_positions[0]
            minima_by_signature[signature].add(tuple(tokens[min_positions]))
            covered_starts.append(start)
    assert covered_starts == [
        start
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high - length + 1)
    ]
    assert (
        len(minima_by_signature)
        == len(set().union(*minima_by_signature.values()))
        == sum(map(len, minima_by_signature.values()))
    )


def test_removes_later_duplicates_and_keeps_surrounding_text(spark):
    text_gen = RandomTextGenerator(1)
    passage = text_gen.text(200)
    short_passage = text_gen.text(40)
    prefix = text_gen.text(70)
    suffix = text_gen.text(70)
    words = passage.split()
    near_duplicate = " ".join([*words[:100], "changed", *words[101:]])
    docs = [
        (1, f"{short_passage} {passage}"),
        (2, f"{prefix}\n{passage.encode().upper().decode()}\n{suffix}"),
        (3, f"Intro. {near_duplicate}"),
        (4, f"{text_gen.text(60)} {short_passage} {text_gen.text(60)}"),
        (5, passage),
    ]
    cleaned = {
        row.doc_id: row
        for row in remove_repeated_passages(table(spark, docs)).collect()
    }
    assert [cleaned[doc_id].text for doc_id, _ in docs] == [
        docs[0][1],
        f"{prefix}\n{suffix}",
        "Intro.",
        docs[3][1],
        "",
    ]
    assert cleaned[2].removed_spans == [(70, 270, 1)]


def test_finds_exact_duplicate_despite_signature_collisions(spark):
    text_gen = RandomTextGenerator(2)
    passage = text_gen.words(55)
    # Each fragment contains enough of the passage to share its MinHash values, but not enough to match.
    fragments = [passage[start : start + 36] for start in (0, 10, 19)] * 12
    docs = list(
        enumerate(
            " ".join([*text_gen.words(30), *fragment, *text_gen.words(30)])
            for fragment in fragments
        )
    )
    docs += [(100, " ".join(passage)), (101, " ".join(passage))]
    cleaned = remove_repeated_passages(
        table(spark, docs), PassageRule(bands=1, hashes_per_band=1)
    ).collect()
    assert {row.doc_id: row.removed_spans for row in cleaned if row.removed_spans} == {
        101: [(0, 55, 100)]
    }


def test_finds_near_duplicate_despite_signature_collisions(spark):
    text_gen = RandomTextGenerator(2)
    passage = text_gen.words(55)
    fragments = [passage[start : start + 36] for start in (0, 10, 19)] * 12
    docs = list(
        enumerate(
            " ".join([*text_gen.words(30), *fragment, *text_gen.words(30)])
            for fragment in fragments
        )
    )
    near_duplicate = [*passage[:27], "changed", *passage[28:]]
    # Document 102 is similar only to document 101, which is itself a near duplicate.
    docs += [
        (100, " ".join(passage)),
        (101, " ".join(near_duplicate)),
        (102, " ".join([*near_duplicate[:15], "other", *near_duplicate[16:]])),
    ]
    cleaned = remove_repeated_passages(
        table(spark, docs), PassageRule(bands=1, hashes_per_band=1)
    ).collect()
    expected = {101: [(0, 55, 100)], 102: [(0, 55, 101)]}
    assert {
        row.doc_id: row.removed_spans for row in cleaned if row.removed_spans
    } == expected


def test_finds_exact_duplicate_despite_earlier_partial_match(spark):
    text_gen, docs = RandomTextGenerator(5), []
    for doc_id in range(0, 30, 3):
        passage = text_gen.words(52)
        partial_match = " ".join(
            [*text_gen.words(30), *passage[2:50], *text_gen.words(30)]
        )
        docs += [
            (doc_id, partial_match),
            (doc_id + 1, " ".join(passage)),
            (doc_id + 2, " ".join(passage)),
        ]
    cleaned = remove_repeated_passages(table(spark, docs)).collect()
    expected = {doc_id: [(0, 52, doc_id - 1)] for doc_id in range(2, 30, 3)}
    assert {
        row.doc_id: row.removed_spans for row in cleaned if row.removed_spans
    } == expected


def test_common_passage_avoids_all_pairs_comparison(spark, monkeypatch):
    text_gen = RandomTextGenerator(6)
    rule = PassageRule()
    num_copies = 200
    comparison_counts = []
    monkeypatch.setattr(
        partners,
        "compare",
        lambda left, *args: comparison_counts.append(len(left)) or compare(left, *args),
    )
    common_words = text_gen.words(49)
    # The word before each copy is shared only with a text that overlaps too little, so no other copy can match it.
    texts = [
        [f"edge{n}", *common_words[:4], *text_gen.words(45)] for n in range(num_copies)
    ]
    texts += [[f"edge{n}", *common_words] for n in range(num_copies)] + [
        ["edge7", *common_words[:-1], "other"]
    ]
    window = {"signature": 1, "root_and_reach": 0}
    span = {"start": 1, "end": 50}
    rows = [
        {
            "doc_id": doc_id,
            "text_hash": 0,
            "text": " ".join(words),
            "windows": [window],
            "spans": [span],
        }
        for doc_id, words in enumerate(texts)
    ]
    doc_windows = partners.read_windows([pa.RecordBatch.from_pylist(rows)], rule)
    matches = pa.Table.from_batches(
        partners.match_holders(doc_windows, rule, arrow_type(partners.MATCH_SCHEMA))
    )
    assert matches["span"].to_pylist() == [
        {"start": 0, "end": 49, "source_id": num_copies + 7}
    ]
    assert sum(comparison_counts) < num_copies


@pytest.mark.parametrize(
    "rule", [PassageRule(), PassageRule(words=12, shingle_words=2)]
)
def test_deduplication_of_overlapping_copies_is_partition_independent(spark, rule):
    text_gen = RandomTextGenerator(3)
    base_passages = [
        text_gen.text(num_words) for num_words in (20, 48, 50, 51, 90, 300)
    ]

    def make_passage():
        return text_gen.edited(
            text_gen.rng.choice([*base_passages, text_gen.text(80)]),
            text_gen.rng.choice([0, 0, 1]),
        )

    docs = [
        (doc_id, "\n".join(make_passage() for _ in range(3))) for doc_id in range(40)
    ]
    docs += [(50, "la " * 700), (51, "la di da " * 100), (52, docs[0][1])]
    results = [
        remove_repeated_passages(table(spark, docs).repartition(n), rule).collect()
        for n in (1, 7)
    ]
    assert sorted(results[0]) == sorted(results[1])
    assert_complete_and_sound(docs, results[0], rule)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_text = RandomTextGenerator(4).text(120_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (None, long_text),
        (3, None),
        (4, ""),
        (5, " \n"),
        (2, long_text),
    ]
    cleaned = remove_repeated_passages(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    assert Counter(row[:2] for row in cleaned) == Counter([*rows[:-1], (2, "")])
    assert_conflicting_columns_preserved(cleaned)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_query_is_complete_and_sound_on_sample_data(spark, data_root):
    docs = (
        queries.read_corpus_table(spark, f"{data_root}/sf0.001", "documents")
        .select("doc_id", "text")
        .collect()
    )
    cleaned = queries.deduplicated_passages(spark, f"{data_root}/sf0.001").collect()
    assert_complete_and_sound(docs, cleaned, PassageRule())
    total_word_counts = {
        row.doc_id: len(split_words(row.text)) + row.removed_words for row in cleaned
    }
    assert total_word_counts == {
        doc_id: len(split_words(text)) for doc_id, text in docs
    }
