"""Test SimHash groups, covering masks and connected components against brute-force results."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from batchlens.llm import queries
from batchlens.llm.components import connected_components
from batchlens.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    generate_words,
    generate_edge_case_documents,
    read_table_rows,
    table,
)
from tests.support import assert_same_rows, rows_of


def compute_expected_groups(docs: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [brute_force.simhash(text) for _, text in docs]
    components = brute_force.smallest_reachable(
        ids, brute_force.near_pairs(fingerprints, 3)
    )
    return list(zip(ids, fingerprints, components))


def make_near_duplicates() -> list[tuple[int, str]]:
    words = generate_words(1, 500)
    edited = [
        " ".join([*words[:pos], "CHANGED", *words[pos + 1 :]])
        for pos in range(0, 400, 10)
    ]
    return [*enumerate(edited, 100), (99, "\n".join(words).upper())]


@pytest.mark.parametrize(
    ("bits", "radius"), [(range(64), 3), (range(1, 64, 7), 3), (range(20), 1)]
)
def test_masks_cover_every_bit_difference_within_radius(bits, radius):
    masks = build_covering_masks(list(bits), radius)
    assert all(masks)
    for differing_bits in combinations(bits, radius):
        diff_mask = sum(1 << bit for bit in differing_bits)
        assert any(not mask & diff_mask for mask in masks)


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(63) | 1 << 63
    bit_flips = (rng.sample(range(64), rng.randint(1, 5)) for _ in range(400))
    fingerprints = sorted(
        {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )
    signed_table = pa.table(
        {"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)}
    )
    edges = rows_of(
        find_hamming_edges(spark.createDataFrame(signed_table), 3, max_bucket=8)
    )
    index_pairs = [
        (fingerprints.index(a % 2**64), fingerprints.index(b % 2**64)) for a, b in edges
    ]
    expected = brute_force.smallest_reachable(
        fingerprints, brute_force.near_pairs(fingerprints, 3)
    )
    assert brute_force.smallest_reachable(fingerprints, index_pairs) == expected
    assert 1 < len(set(expected)) < len(fingerprints)


def test_connected_components_of_chain_star_and_self_loop(spark):
    edges = [
        *pairwise(range(120)),
        *((500, leaf) for leaf in range(501, 600)),
        (900, 900),
    ]
    components_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    )
    components = dict(rows_of(components_df))
    assert components_df.count() == 220
    assert (
        {components[node] for node in range(120)} == {components[0]} <= set(range(120))
    )
    assert (
        {components[node] for node in range(500, 600)}
        == {components[500]}
        != {components[0]}
    )


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(strained_spark):
    docs = generate_edge_case_documents() + make_near_duplicates()
    actual = rows_of(find_near_duplicate_groups(table(strained_spark, docs)))
    expected = compute_expected_groups(docs)
    assert_same_rows(
        [(i, fingerprint % 2**64, group) for i, fingerprint, group in actual], expected
    )
    assert len({fingerprint for _, fingerprint, group in expected if group == 99}) > 5


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = generate_edge_case_documents() + make_near_duplicates()
    docs_df = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    representatives = {
        row
        for row, (i, _, group) in zip(rows, compute_expected_groups(rows))
        if i == group
    }
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), representatives)


def test_simhash_dedup_query_matches_brute_force_on_sample_data(spark, small_dir):
    expected = compute_expected_groups(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    ]
    assert_same_rows(queries.simhash_dedup(spark, small_dir), expected_hex)
