import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from millpond.llm import queries
from millpond.llm.components import connected_components
from millpond.llm.simhash import (
    choose_coarse_grids,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    segment_counts,
)
from tests.llm.corpus import (
    RandomTextGenerator,
    assert_conflicting_columns_preserved,
    find_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset

UINT64_MASK = 2**64 - 1


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_groups(fingerprints, max_distance=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def test_near_duplicate_groups_match_brute_force(spark):
    text_gen = RandomTextGenerator(1)
    originals = [text_gen.text(400) for _ in range(5)]
    texts = [
        text_gen.edited(text, num_edits)
        for text in originals
        for num_edits in (0, 0, 1, 2, 3, 5, 8, 60)
    ]
    texts += [
        None,
        "",
        " \n\t",
        "One",
        "oNE",
        "É",
        "é",
        "a  b\tc",
        "a b c",
        "a\u00a0b c",
        text_gen.text(40_000),
    ]
    fingerprints = {
        doc_id - 7: compute_reference_fingerprint(text)
        for doc_id, text in enumerate(texts)
    }
    rows = list(zip(fingerprints, texts))

    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(table(spark, [*rows, rows[3], (None, texts[0])]))
    )
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), component_id)
        for doc_id, component_id in compute_reference_groups(fingerprints).items()
    ]
    expected += [expected[3], (None, expected[0][1], None)]
    assert to_multiset(groups_df, "doc_id", "fingerprint", "component_id") == Counter(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "tile_points"), [(4, 1024), (4, 8), (7, 50), (0, 8)]
)
def test_grid_join_preserves_connectivity_in_dense_cells(spark, distance, tile_points):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, UINT64_MASK, rng.getrandbits(64), rng.getrandbits(64)):
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(9)))
            for _ in range(60)
        }
    fingerprints = dict(enumerate(fingerprints))
    fingerprints_df = table(
        spark,
        [(node, to_signed_int64(bits)) for node, bits in fingerprints.items()],
        "node long, fingerprint long",
    )

    roots = dict(
        connected_components(
            build_fingerprint_edges(fingerprints_df, distance, tile_points)
        ).collect()
    )
    assert {
        node: roots.get(node, node) for node in fingerprints
    } == compute_reference_groups(fingerprints, distance)


def test_embedding_encodes_bit_count_per_segment(spark):
    values = [
        0,
        UINT64_MASK,
        1 << 63,
        *(random.Random(n).getrandbits(64) for n in range(20)),
    ]
    bits_df = table(spark, [(to_signed_int64(value),) for value in values], "bits long")
    for bits, counts in bits_df.select("bits", segment_counts(F.col("bits"))).collect():
        for shift in range(0, 64, 2):
            assert counts >> shift & 3 == (1 << (bits >> shift & 3).bit_count()) - 1


@pytest.mark.parametrize("points", [10, 10**6, 10**10])
def test_any_four_axes_are_masked_out_by_some_grid(points):
    masks = choose_coarse_grids(points, 4, 4096)
    rng = random.Random(points)
    for _ in range(200):
        changed_bits = sum(3 << 2 * axis for axis in rng.sample(range(32), 4))
        assert any(mask & changed_bits == 0 for mask in masks)


def test_long_shuffled_path_forms_single_component(spark):
    nodes = random.Random(3).sample(range(-100, 100), 120)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    roots_df = connected_components(table(spark, edges * 2, "node long, root long"))
    assert to_multiset(roots_df) == Counter(
        (node, min(nodes)) for node in nodes if node != min(nodes)
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text_gen = RandomTextGenerator(2)
    text_a = text_gen.text(50)
    text_b = text_gen.text(50)
    rows = [
        (3, text_a),
        (3, text_a),
        (5, f" {text_a}\n"),
        (4, text_a),
        (6, text_b),
        (None, text_b),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(table(spark, [*rows, (7, None), (8, "")]))
    ).collect()
    assert Counter(row[:2] for row in deduplicated) == Counter(
        [(3, text_a), (6, text_b), (None, text_b), (7, None)]
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    docs = queries.read_corpus_table(
        spark, f"{data_root}/sf0.001", "documents"
    ).collect()
    fingerprints = {doc.doc_id: compute_reference_fingerprint(doc.text) for doc in docs}
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in compute_reference_groups(fingerprints).items()
    )
    assert (
        to_multiset(queries.simhash_components(spark, f"{data_root}/sf0.001"))
        == expected
    )
