import numpy as np
import pytest
import xxhash

from dockpulse.llm import queries
from dockpulse.llm.bit_slices import to_bit_planes, find_lanes_within_radius
from dockpulse.llm.components import connected_components
from dockpulse.llm.scratch import stored
from dockpulse.llm.simhash import (
    _build_lsh_masks,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from dockpulse.session import create_local_dataframe
from tests.llm.corpora import sort_rows, make_edge_case_rows, words


def simhash(text):
    encoded_words = [word.encode().lower() for word in words(text)]
    shingles = [
        b" ".join(encoded_words[start : start + 3])
        for start in range(max(len(encoded_words) - 2, bool(encoded_words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def smallest_reachable(edges, nodes):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def near_pairs(fingerprints, radius):
    unsigned = np.asarray(fingerprints).view(np.uint64)
    return np.argwhere(np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius)


def make_clustered_fingerprints(count):
    """Generate fingerprints, each within Hamming distance 4 of one of four random cluster centres."""
    rng = np.random.default_rng(count)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (count, 4), dtype=np.uint64)
    noise = np.bitwise_xor.reduce(
        bit_flips * rng.integers(0, 2, (count, 4), dtype=np.uint64), axis=1
    )
    return rng.choice(rng.integers(0, 2**64, 4, dtype=np.uint64), count) ^ noise


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_counters_match_popcount(radius):
    fingerprints = make_clustered_fingerprints(128)
    query_fingerprints = np.repeat(fingerprints, 2)
    blocks = np.tile([0, 1], 128)
    match_masks = find_lanes_within_radius(
        to_bit_planes(fingerprints),
        query_fingerprints,
        blocks,
        np.full(256, 2**64 - 1, np.uint64),
        radius,
    )
    match_matrix = np.unpackbits(match_masks.view(np.uint8), bitorder="little").reshape(
        128, 128
    )
    assert np.array_equal(np.argwhere(match_matrix), near_pairs(fingerprints, radius))


@pytest.mark.parametrize(("count", "n_masks"), [(10, 4), (10**9, 10), (10**11, 20)])
def test_at_least_one_lsh_mask_matches_after_any_three_bit_flips(count, n_masks):
    masks = np.array(_build_lsh_masks(count, 3))
    bits = np.int64(1) << np.arange(64)
    differences = (bits[:, None, None] | bits[:, None] | bits).ravel()
    assert (
        len(masks) == n_masks
        and ((differences[:, None] & masks) == 0).any(axis=1).all()
    )


def test_tiling_oversized_buckets_preserves_connected_components(spark):
    fingerprints = np.unique(make_clustered_fingerprints(900)).view(np.int64)
    nodes = fingerprints.tolist()
    edges = link_fingerprints(
        create_local_dataframe(spark, list(zip(nodes)), "fingerprint long"),
        2,
        tile_size=16,
    ).collect()
    expected = smallest_reachable(
        fingerprints[near_pairs(fingerprints, 2)].tolist(), nodes
    )
    assert (
        smallest_reachable(edges, nodes) == expected and len(set(expected.values())) > 4
    )


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(nodes[:39], nodes[1:40], strict=True),
        *((node, nodes[-1]) for node in nodes[45:]),
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges * 2, "a long, b long"), stored
    ).collect()
    roots = smallest_reachable(edges, nodes)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = find_near_duplicate_groups(odd_docs).collect()
    min_id_by_fingerprint = {
        0: 7,
        simhash(make_edge_case_rows()[0][1]): 1,
        simhash(make_edge_case_rows()[5][1]): 5,
    }
    expected = [
        (doc_id, simhash(text), min_id_by_fingerprint.get(simhash(text), doc_id))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    actual_unsigned = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ]
    assert sort_rows(actual_unsigned) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -4,
        1,
        3,
        3,
        5,
        7,
        11,
        12,
        2**63 - 1,
    ]
    assert drop_near_duplicates(no_docs).collect() == []


def test_query_matches_brute_force(spark, medium_tables, stored_docs):
    doc_ids = np.array([doc["doc_id"] for doc in stored_docs])
    fingerprints = [simhash(doc["text"]) for doc in stored_docs]
    component_ids = smallest_reachable(
        doc_ids[near_pairs(np.array(fingerprints, np.uint64), 3)].tolist(),
        doc_ids.tolist(),
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in zip(doc_ids.tolist(), fingerprints, strict=True)
    ]
    assert sort_rows(
        queries.near_duplicates(spark, medium_tables).collect()
    ) == sort_rows(expected)
