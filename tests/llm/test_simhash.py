"""Tests for SimHash fingerprints, the near-duplicate index and connected components."""

import random
from collections import Counter

import pytest

from centwise.llm import gray_index, queries
from centwise.llm.batches import prepare_workers
from centwise.llm.components import find_component_roots
from centwise.llm.simhash import drop_near_duplicates
from tests.comparison import collect_multiset, collect_rows
from tests.frames import create_df
from tests.llm import brute_force
from tests.llm.made_up import generate_prose


def generate_clustered_fingerprints(n_clusters: int, cluster_size: int) -> list[int]:
    """Generate random walks of 1-5 bit flips per step, so only some steps are near-duplicates."""
    rng = random.Random(0)
    fingerprints = [0, 1, 2**63, 2**64 - 1]
    for _ in range(n_clusters):
        fingerprint = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.append(fingerprint)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
    return [fingerprint - 2**64 * (fingerprint >> 63) for fingerprint in fingerprints]


def test_groups_match_brute_force(spark, corpus_dir, texts):
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in texts]
    roots = brute_force.hamming_groups(
        [fingerprint for _, fingerprint in fingerprints], 3
    )
    expected = Counter()
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in fingerprints
            if roots[other_fingerprint] == roots[fingerprint]
        ]
        expected[
            doc_id,
            f"{fingerprint:016x}",
            min(set(member_ids) - {None}, default=None),
            len(member_ids),
        ] += 1
    assert collect_multiset(queries.simhash_groups(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    ("max_distance", "page_bits"), [(3, 3), (3, 15), (4, 5), (1, 0)]
)
@pytest.mark.usefixtures("many_slices")
def test_index_matches_brute_force_regardless_of_page_boundaries(
    spark, max_distance, page_bits
):
    prepare_workers(spark)
    fingerprints = generate_clustered_fingerprints(60, 12)
    fingerprints_df = create_df(spark, zip(fingerprints), "fingerprint LONG")
    edges = gray_index.find_near_duplicate_edges(
        fingerprints_df, max_distance, page_bits
    )
    actual = brute_force.connected_components(fingerprints, collect_rows(edges))
    assert actual == brute_force.hamming_groups(fingerprints, max_distance)


@pytest.mark.usefixtures("many_slices")
def test_upper_index_levels_prune_most_page_pairs(spark):
    pages = gray_index._build_pages(
        spark.range(2**15).selectExpr("xxhash64(id) AS fingerprint"), 6
    )
    pages = pages.checkpoint()
    assert (
        gray_index._find_candidate_page_pairs(pages, 3, 6).count() < 30 * pages.count()
    )


def test_dense_cluster_yields_one_edge_per_member_not_per_pair(spark):
    prepare_workers(spark)
    edges = gray_index.find_near_duplicate_edges(
        spark.range(2**11).toDF("fingerprint"), 3
    )
    assert set(collect_rows(edges)) == {
        (fingerprint, 0) for fingerprint in range(1, 2**11)
    }


@pytest.mark.usefixtures("large_scale_plans")
def test_connected_components_of_shuffled_path_star_and_random_graph(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    pairs = [*zip(path, path[1:]), *[(200, leaf) for leaf in range(100, 200)]]
    pairs += [rng.sample(range(300, 500), 2) for _ in range(150)]
    edges = create_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node LONG, lower LONG"
    )
    expected = brute_force.connected_components(range(500), pairs)
    assert dict(collect_rows(find_component_roots(edges))) == {
        node: root for node, root in expected.items() if node != root
    }


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(1, 3000)
    other_text = generate_prose(2, 3000)
    rows = [
        (None, text),
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, other_text),
    ]
    docs = create_df(spark, [*rows, (8, None), (7, "")], "doc_id LONG, text STRING")
    assert collect_multiset(drop_near_duplicates(docs)) == Counter(
        [rows[2], rows[4], (7, "")]
    )
