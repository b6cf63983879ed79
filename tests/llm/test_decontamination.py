import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from millpond.llm import queries, sieve
from millpond.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    RandomTextGenerator,
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def build_ngram_index(items, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    return item_ids_by_ngram


def matches_ngram(candidate, ngram, min_match_ratio):
    width = min(3, len(ngram))
    shingle_matches = [
        candidate[i : i + width] == ngram[i : i + width]
        for i in range(len(ngram) - width + 1)
    ]
    return sum(shingle_matches) >= math.ceil(min_match_ratio * len(shingle_matches))


def find_contamination_brute_force(text, ngram_index, min_match_ratio=1.0):
    """Return (n_words, hit_words, item_ids) by checking every position in the text."""
    words = split_words(text)
    hits = set()
    item_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            candidate = words[start : start + length]
            for ngram in [candidate] if min_match_ratio == 1 else ngram_index:
                if (
                    ngram in ngram_index
                    and len(ngram) == length
                    and matches_ngram(candidate, ngram, min_match_ratio)
                ):
                    hits.update(range(start, start + length))
                    item_ids |= ngram_index[ngram] - {None}
    return len(words), sorted(hits), sorted(item_ids)


@pytest.mark.parametrize(
    ("size", "share", "sieve_bits"), [(6, 1.0, 28), (6, 1.0, 6), (9, 0.5, 28)]
)
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, size, share, sieve_bits
):
    monkeypatch.setattr(sieve, "_MAX_ADDRESS_BITS", sieve_bits)
    rng = random.Random(size)

    def make_text(num_words):
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice([" ", ", ", "\n_"])
            for _ in range(num_words)
        )

    items = [(n, make_text(rng.randrange(4, 20))) for n in range(12)]
    items += [
        (20, "solo"),
        (21, "two words"),
        (22, None),
        (23, "?!"),
        items[0],
        (24, items[1][1]),
        (None, "no id"),
    ]
    docs = [
        (
            n,
            f"{make_text(rng.randrange(30))} {rng.choice(items)[1]} {make_text(rng.randrange(30))}",
        )
        for n in range(40)
    ]
    docs += [
        (50, None),
        (51, ""),
        (52, "two"),
        (53, "words solo"),
        (54, items[2][1] * 30),
        docs[0],
        (None, "No ID"),
    ]

    result_df = find_contamination(
        with_conflicting_columns(table(spark, docs)),
        table(spark, items, ITEMS_SCHEMA),
        size,
        share,
    )
    ngram_index = build_ngram_index(items, size)
    expected = [
        (doc_id, *find_contamination_brute_force(text, ngram_index, share))
        for doc_id, text in docs
    ]
    assert sorted((row[:4] for row in result_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_drops_documents_at_least_five_percent_contaminated(spark):
    text_gen = RandomTextGenerator(1)
    item = text_gen.text(13)
    rows = [
        (n, f"{item} {text_gen.text(num_words)}")
        for n, num_words in enumerate([0, 247, 248, 100_000])
    ]
    rows += [
        (7, None),
        (7, None),
        (8, item.rpartition(" ")[0]),
        (None, item),
        (None, "clean"),
    ]
    result = drop_contaminated(
        with_conflicting_columns(table(spark, rows)),
        table(spark, [(1, item)], ITEMS_SCHEMA),
    ).collect()
    assert Counter(row[:2] for row in result) == Counter([*rows[2:7], rows[8]])
    assert_conflicting_columns_preserved(result)


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = table(spark, [(1, "a b c")])
    items_df = table(spark, [(1, "a b c")], ITEMS_SCHEMA)
    assert [
        row[:4] for row in find_contamination(docs_df, items_df.limit(0)).collect()
    ] == [(1, 3, [], [])]
    assert find_contamination(docs_df.limit(0), items_df).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    docs_df, items_df = (
        queries.read_corpus_table(spark, f"{data_root}/sf0.01", name)
        for name in ("documents", "benchmark")
    )
    ngram_index = build_ngram_index(items_df.collect(), 13)
    expected = Counter()
    for doc in docs_df.collect():
        num_words, hits, item_ids = find_contamination_brute_force(
            doc.text, ngram_index
        )
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected[
            doc.doc_id,
            num_words,
            len(hits),
            len(item_ids),
            digest,
            0 < 20 * len(hits) >= num_words,
        ] += 1
    assert any(row[-1] for row in expected)
    assert (
        to_multiset(queries.benchmark_contamination(spark, f"{data_root}/sf0.01"))
        == expected
    )
