"""Tests for MinHash near-duplicate detection, checked against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tablerefinery.llm import jobs
from tablerefinery.llm.components import EDGES_PER_TASK, connected_components
from tablerefinery.llm.minhash import TILE_WEIGHT, find_near_duplicates
from tablerefinery.llm.odd_sketch import MinHashScheme, pairwise_hamming_distances
from tablerefinery.sinks.staging import staging
from tablerefinery.sql_files import load_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    find_connected_components,
    make_edge_case_rows,
    generate_words,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import create_dataframe, query

BIGRAM_SCHEME = MinHashScheme(shingle_words=2)


def brute_force(texts, size):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + size])
                for start in range(max(len(words) - size + 1, bool(words)))
            }
        )
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in find_connected_components(
            range(len(shingle_sets)), similar_pairs
        ).items()
    ]


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = query(sample_dir, load_sql("near_duplicate_groups"))
    assert_same_rows(jobs.near_duplicate_groups(spark, sample_dir), expected)
    assert 50 < expected["kept"].to_pylist().count(False) < 500


def test_handles_near_threshold_short_empty_and_long_texts(spark):
    at_threshold = generate_words(1, 11)
    below_threshold = generate_words(2, 101)
    long_doc = generate_words(3, 200_000)
    texts = [
        at_threshold,
        at_threshold[:9],
        below_threshold,
        below_threshold[:80],
        long_doc,
        long_doc[:150_000] + generate_words(4, 50_000),
        long_doc[1000:],
    ]
    texts = [" ".join(words) for words in texts] + [
        "Word",
        " word\n",
        "É",
        "é",
        "a b a b",
        "b a b",
        *EDGE_CASE_TEXTS * 2,
    ]

    actual = sorted(
        collect_tuples(
            find_near_duplicates(make_documents(spark, texts), BIGRAM_SCHEME)
        )
    )

    assert actual == brute_force(texts, 2)
    assert [row[2] for row in actual[:16]] == [
        0,
        0,
        2,
        3,
        4,
        5,
        4,
        7,
        7,
        9,
        10,
        11,
        11,
        13,
        14,
        15,
    ]


def test_large_sparse_cluster_matches_brute_force_across_many_tiles(
    spark, settings, as_if_large
):
    settings({TILE_WEIGHT.key: 12_000})
    rng = Random(5)
    base_words = generate_words(5, 120)
    texts = [" ".join(base_words)] * 30
    for i in range(260):
        words = list(base_words)
        for position in rng.sample(range(len(base_words)), rng.randint(1, 6)):
            words[position] = f"edit{i % 7}"
        texts.append(" ".join(words))
    # The two outliers are similar only to each other, and their high IDs keep them from being chosen as pivots.
    outlier = base_words[:100] + generate_words(6, 20)
    rng.shuffle(texts)
    texts += [" ".join(outlier), " ".join(outlier[:-3])]

    expected = brute_force(texts, 5)
    assert_same_rows(find_near_duplicates(make_documents(spark, texts)), expected)
    assert 20 < sum(row[3] for row in expected) < 200


def test_finds_similar_pair_when_neither_document_matches_pivot(spark):
    scheme = MinHashScheme(shingle_words=1, bands=1, band_rows=1)
    candidates = (
        [generate_words(seed, 60), generate_words(seed, 100), generate_words(seed, 95)]
        for seed in range(50)
    )
    for texts in ([" ".join(words) for words in triple] for triple in candidates):
        if (
            len(
                np.unique(
                    scheme.band_keys(
                        scheme.samples(scheme.shingle_sets(pa.array(texts)))
                    )
                )
            )
            == 1
        ):
            break
    assert_same_rows(
        find_near_duplicates(make_documents(spark, texts), scheme).select(
            "component_id"
        ),
        [(0,), (1,), (1,)],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    df = make_edge_case_rows(spark, "a b c", "A B C")
    assert_same_rows(
        find_near_duplicates(df), [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )
    assert collect_tuples(find_near_duplicates(df.limit(0))) == []


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.98])
def test_sketches_estimate_high_similarity_without_false_negatives(similarity):
    rng = np.random.default_rng(1)
    num_shared = round(1000 * similarity)
    full_sets = [rng.integers(2**63, size=1000, dtype=np.uint64) for _ in range(300)]
    left, right = (
        BIGRAM_SCHEME.sketches(BIGRAM_SCHEME.samples(shingle_sets))
        for shingle_sets in (
            full_sets,
            [full_set[:num_shared] for full_set in full_sets],
        )
    )
    distances = pairwise_hamming_distances(left, right)

    estimates = BIGRAM_SCHEME.estimated_similarity(distances.diagonal())
    assert abs(estimates.mean() - similarity) < 0.006 and estimates.std() < 0.035
    assert (
        distances.diagonal().max()
        <= BIGRAM_SCHEME.most_differing_bits()
        < distances[~np.eye(300, dtype=bool)].min()
    )


@pytest.mark.parametrize(
    "mistake",
    [{"threshold": 0}, {"threshold": 1.1}, {"bands": 0}, {"sketch_bits": 100}],
)
def test_scheme_rejects_invalid_parameters(mistake):
    with pytest.raises(ValueError):
        MinHashScheme(**mistake)


def test_connected_components_of_chain_star_and_random_graphs_across_multiple_levels(
    spark, settings
):
    settings({EDGES_PER_TASK.key: 150})
    rng = Random(2)
    edges = [(node, node + 1) for node in range(-5, 400)] + [
        (900, node) for node in range(500, 900)
    ]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1500, 2000)) for _ in range(500)
    ] * 2
    with staging(spark) as stage:
        components_df = connected_components(
            create_dataframe(spark, "a bigint, b bigint", [*edges, (7000, 7000)]), stage
        )
        assert_same_rows(
            components_df,
            find_connected_components(
                {node for edge in edges for node in edge}, edges
            ).items(),
        )
