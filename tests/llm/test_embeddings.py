"""Tests for grouping similar vectors, checked against a full cosine similarity matrix."""

from math import inf, nan

import numpy as np
import pytest

from tablerefinery.llm import jobs
from tablerefinery.llm.embeddings import (
    VectorSearchConfig,
    link_recall,
    group_similar_vectors,
)
from tablerefinery.llm.quantizer import Quantizer, l2_normalize
from tests.llm.support import find_connected_components, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import create_dataframe, read_raw_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(vectors):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


def make_near_duplicate_vectors(dim):
    """Generate random vectors, neighbours around the threshold, exact duplicates and a cluster of a third of the rows."""
    rng = np.random.default_rng(dim)
    base = l2_normalize(rng.normal(size=(700, dim)))

    def perturb(centres, distance):
        return centres + distance * l2_normalize(rng.normal(size=centres.shape))

    neighbours = perturb(base[:400], rng.uniform(0.28, 0.37, (400, 1)))
    vectors = np.vstack(
        [
            base,
            neighbours,
            base[:50],
            base[[3] * 50],
            5 * base[:20],
            perturb(base[[9] * 600], 0.23),
        ]
    )
    return rng.permutation(vectors)


@pytest.mark.parametrize(("width", "probe_sigmas"), [(64, inf), (5, 5.0)])
def test_exhaustive_probing_counts_each_edge_once_across_lists_shards_and_lanes(
    spark, width, probe_sigmas
):
    vectors = make_near_duplicate_vectors(width)
    config = VectorSearchConfig(
        probe_sigmas=probe_sigmas, sample_rows=900, shard_vectors=150, lane_vectors=500
    )
    assert_same_rows(
        group_similar_vectors(
            create_dataframe(spark, SCHEMA, enumerate(vectors.tolist())), config
        ),
        brute_force(vectors),
    )


def test_default_probing_finds_all_groups_with_high_edge_recall(spark):
    vectors = make_near_duplicate_vectors(64)
    df = create_dataframe(spark, SCHEMA, enumerate(vectors.tolist()))
    expected = np.array(brute_force(vectors))
    result_df = group_similar_vectors(df)
    actual = np.array(sorted(collect_tuples(result_df)))

    assert (actual[:, 2] == expected[:, 2]).all() and (
        actual[:, 1] <= expected[:, 1]
    ).all()
    recall = link_recall(df, result_df, VectorSearchConfig(shard_vectors=200), every=5)
    assert recall == actual[::5, 1].sum() / expected[::5, 1].sum() > 0.999


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = sorted(
        read_raw_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    assert_same_rows(
        jobs.embedding_groups(spark, sample_dir),
        brute_force(np.array([row["embedding"] for row in rows])),
    )


def test_quantizer_prunes_most_candidates_without_false_negatives():
    vectors = l2_normalize(make_near_duplicate_vectors(64))
    quantizer = Quantizer.fit(vectors, 1)
    is_candidate = quantizer.may_be_within(
        VectorSearchConfig().radius,
        vectors,
        quantizer.tables(vectors),
        quantizer.encode(vectors),
    )
    similarities = vectors @ vectors.T
    assert (
        is_candidate[similarities >= 0.95].all()
        and is_candidate[similarities < 0.5].mean() < 0.001
    )


def test_handles_invalid_vectors_edge_case_rows_and_empty_input(spark, as_if_large):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e-300]),
        (22, [1.0, -0.0]),
        (23, [1e-200, 0.0]),
    ]
    rows += [
        (24, [-1.0, 0.0]),
        (25, [1.0, 0.0, 0.0]),
        (26, [2.0, 0.1, 0.0]),
        (27, [1.0]),
        (None, [1.0, 0.0]),
    ]
    df = with_clashing_columns(
        create_dataframe(spark, SCHEMA, [*enumerate(invalid_vectors), *rows])
    )

    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 24, 27)] + [
        (25, 1, 25, True),
        (26, 1, 25, False),
    ]
    assert_same_rows(
        group_similar_vectors(df),
        expected + [(vec_id, 3, 20, vec_id == 20) for vec_id in range(20, 24)],
    )
    assert collect_tuples(group_similar_vectors(df.limit(0))) == []
