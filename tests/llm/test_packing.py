import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millpond.llm import queries, tokens
from millpond.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_sequences,
)
from millpond.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import (
    RandomTextGenerator,
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset

CHUNKS_SCHEMA = "doc_id long, start long, length long"
EDGE_CASE_TEXTS = [
    *(None, "", " \n", "It's O'Neil's 2024!!", "e \u0301 e\u0301 ΟΔΟΣ ΟΔΟΣ. İ"),
    *("UPPER.", "a\u00a0b\u2003c\x1cd\x85e\0f"),
    *("one<|endoftext|>two <|ENDOFTEXT|>", "漢字 🛰️", "x" * 3000),
    *(
        "Wait... What?, No,. A.B. it's. 's, J\u030c. Éa. a.\u0301 a,<|endoftext|>.",
        ".",
        "Ab, aB. AB",
        "^ a^ ^^",
    ),
]


def get_tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def assert_contiguous(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


histograms = st.dictionaries(st.integers(1, 30), st.integers(1, 4), max_size=5)


@settings(deadline=None, database=None)
@given(histograms, st.integers(0, 60))
def test_subset_sum_is_optimal(histogram, capacity):
    subset = solve_subset_sum(histogram, sorted(histogram), capacity)
    sums = (
        sum(np.multiply(counts, list(histogram)))
        for counts in product(*(range(n + 1) for n in histogram.values()))
    )
    assert subset <= Counter(histogram) and sum(subset.elements()) == max(
        total for total in sums if total <= capacity
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_plan_uses_each_chunk_once_and_has_bounded_size(histogram):
    plan = list(plan_sequences(histogram, 64))
    used = Counter()
    for combination, repeats in plan:
        assert sum(combination.elements()) <= 64
        used += {length: count * repeats for length, count in combination.items()}
    assert used == histogram and len(plan) <= 7 * len(histogram)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_document_tokens_round_trip_through_packing(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 3000)
    text_gen = RandomTextGenerator(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(text_gen.text(text_gen.rng.randrange(40)) for _ in range(60)),
        text_gen.text(3000),
    ]
    chunks_df = tokenize_into_pieces(
        with_conflicting_columns(table(spark, enumerate(texts))),
        get_tokenizer_path(name),
        2,
        100,
    )

    chunks_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(
        pack_pieces(chunks_df, 100), 100, pad_id=70_000
    ).collect():
        token_ids = unpack_token_ids(sequence.ids)
        assert token_ids[sequence.tokens :] == [70_000] * (100 - sequence.tokens) * (
            sequence.tokens.bit_count() > 1
        )
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id][chunk.start] = token_ids[
                chunk.offset : chunk.offset + chunk.length
            ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, text in enumerate(texts):
        reassembled = [
            token
            for _, chunk in sorted(chunks_by_doc[doc_id].items())
            for token in chunk
        ]
        assert reassembled == tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids + [2]


def test_sharded_packing_of_skewed_lengths_is_order_independent(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, 0, rng.choice([7, rng.randint(1, 50)])) for doc_id in range(600)
    ] + [(None, 0, 7), (1, 0, 3)] * 2
    packed_df = pack_pieces(
        with_conflicting_columns(table(spark, rows, CHUNKS_SCHEMA)), 50, shard_pieces=4
    )
    assert assert_contiguous(packed_df.collect(), 50) <= 1.02 * math.ceil(
        sum(row[2] for row in rows) / 50
    )
    assert_conflicting_columns_preserved(packed_df.collect())
    assert to_multiset(
        pack_pieces(
            with_conflicting_columns(table(spark, rows[::-1], CHUNKS_SCHEMA)),
            50,
            shard_pieces=4,
        )
    ) == to_multiset(packed_df)


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(table(spark, []), get_tokenizer_path(), 2, 8), 8
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(spark, [(1, 0, 9), (2, 0, None), (3, 0, 8)], CHUNKS_SCHEMA), 8
        )


def test_query_packs_all_sample_tokens_with_minimal_padding(spark, data_root):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    docs = queries.read_corpus_table(
        spark, f"{data_root}/sf0.001", "documents"
    ).collect()
    token_ids_by_doc = {
        doc.doc_id: tokenizer.encode(doc.text, add_special_tokens=False).ids + [2]
        for doc in docs
    }
    chunks = queries.packed_pieces(spark, f"{data_root}/sf0.001").collect()

    token_counts = Counter()
    for chunk in sorted(chunks):
        expected_ids = np.array(
            token_ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length],
            "<u4",
        )
        assert chunk[1:5] == (
            token_counts[chunk.doc_id],
            len(expected_ids),
            zlib.crc32(expected_ids),
            len(token_ids_by_doc[chunk.doc_id]),
        )
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert assert_contiguous(chunks, 4096) <= token_counts.total() // 4096 + 2
