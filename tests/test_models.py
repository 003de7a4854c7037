"""Tests that models beat simple baselines on held-out rows, avoid data leakage and handle edge cases."""

from itertools import product
from statistics import fmean

import numpy as np
import pytest

from tablerefinery.plans.models.municipal import literacy_rate_model, target_miss_model
from tablerefinery.plans.models.peer_groups import (
    municipality_peer_groups,
    peer_group_benchmark,
)
from tablerefinery.plans.models.pupils import pupil_literacy_model
from tablerefinery.sql_files import load_sql
from tests.support import brute_force
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import query, sheet_row


def select(data_dir, query_name, columns, condition):
    return query(
        data_dir, f"SELECT {columns} FROM ({load_sql(query_name)}) WHERE {condition}"
    )


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def test_rate_model_beats_linear_fit_on_prior_rate(spark, sample_dir):
    train_pdf = select(
        sample_dir, "gold_municipal_features", "*", "ano = 2024 AND prior_rate NOT NULL"
    ).to_pandas()
    scored_pdf = literacy_rate_model(spark, sample_dir).toPandas()

    baseline = np.polyval(
        np.polyfit(train_pdf.prior_rate, train_pdf.rate, 1), scored_pdf.prior_rate
    )
    assert np.mean((scored_pdf.predicted_rate - scored_pdf.rate) ** 2) < np.mean(
        (baseline - scored_pdf.rate) ** 2
    )


def test_target_miss_model_beats_base_rate(spark, sample_dir):
    train_filter = "prior_rate NOT NULL AND right(co_municipio, 1) NOT IN ('0', '1')"
    ((base_rate,),) = collect_tuples(
        select(
            sample_dir,
            "gold_municipal_features",
            "avg((rate < target)::INT)",
            train_filter,
        )
    )
    scored_pdf = target_miss_model(spark, sample_dir).toPandas()
    assert log_loss(scored_pdf.missed, scored_pdf.miss_probability) <= 0.95 * log_loss(
        scored_pdf.missed, base_rate
    )


def test_pupil_model_beats_base_rate(spark, sample_dir):
    ((base_rate,),) = collect_tuples(
        select(
            sample_dir,
            "pupil_silver_build",
            "avg(in_alfabetizado)",
            "assessed AND ano < 2025",
        )
    )
    scored_pdf = (
        pupil_literacy_model(spark, sample_dir).where("label IS NOT NULL").toPandas()
    )
    assert log_loss(scored_pdf.label, scored_pdf.probability) <= 0.99 * log_loss(
        scored_pdf.label, base_rate
    )


def build_tables_with_changed_rows(tables, table_name, is_held_out, get_overrides):
    rows_by_table = make_edge_case_tables(seed=7)
    rows_by_table[table_name] = [
        row | get_overrides(row) if is_held_out(row) else row
        for row in rows_by_table[table_name]
    ]
    return tables(**rows_by_table)


def mirrored_rate(row):
    rate = brute_force.number(row.get("pc_aluno_alfabetizado"))
    return {} if rate is None else {"pc_aluno_alfabetizado": str(100 - rate)}


def test_rate_model_scores_all_held_out_rows_without_leakage(
    spark, awkward_dir, tables
):
    scored_df = literacy_rate_model(spark, awkward_dir)
    columns = "co_municipio, no_tp_rede, prior_rate, rate"
    condition = "ano = 2025 AND prior_rate NOT NULL"
    expected = select(awkward_dir, "gold_municipal_features", columns, condition)
    assert_same_rows(
        scored_df.where("predicted_rate BETWEEN 0 AND 100").drop("predicted_rate"),
        expected,
    )

    changed_dir = build_tables_with_changed_rows(
        tables,
        "municipal_results",
        lambda row: brute_force.integer(row.get("ano")) == 2025,
        mirrored_rate,
    )
    assert_same_rows(
        literacy_rate_model(spark, changed_dir).drop("rate"), scored_df.drop("rate")
    )


def test_target_miss_model_scores_all_held_out_rows(spark, awkward_dir):
    columns = "ano, co_municipio, no_tp_rede, prior_rate, target, rate < target"
    condition = "target NOT NULL AND prior_rate NOT NULL AND right(co_municipio, 1) IN ('0', '1')"
    scored_df = target_miss_model(spark, awkward_dir).where(
        "miss_probability > 0 AND miss_probability < 1"
    )
    expected = select(awkward_dir, "gold_municipal_features", columns, condition)
    assert_same_rows(scored_df.drop("miss_probability"), expected)


def test_pupil_model_scores_all_held_out_rows_without_leakage(
    spark, awkward_dir, tables
):
    scored_df = pupil_literacy_model(spark, awkward_dir)
    columns = "id_aluno, co_municipio, id_escola, if(assessed, in_alfabetizado, NULL)"
    expected = select(awkward_dir, "pupil_silver_build", columns, "ano = 2025")
    assert_same_rows(
        scored_df.where("probability > 0 AND probability < 1").drop("probability"),
        expected,
    )

    passing_result = {
        "in_presenca": 1,
        "vl_peso": 9.0,
        "vl_proficiencia": 900.0,
        "in_alfabetizado": 1,
    }
    changed_dir = build_tables_with_changed_rows(
        tables,
        "pupil_results",
        lambda row: row["ano"] == 2025,
        lambda row: passing_result,
    )
    assert_same_rows(
        pupil_literacy_model(spark, changed_dir).drop("label"), scored_df.drop("label")
    )


def test_models_fall_back_without_training_rows(spark, tables):
    results = [
        sheet_row(1, 3, "2024", "10", "40"),
        sheet_row(1, 4, "2025", "10", "45", meta_final_2025="50"),
    ]
    data_dir = tables(
        municipal_results=results,
        pupil_results=[{"record_no": 1, "ano": 2025, "id_aluno": 1}],
    )
    assert collect_tuples(literacy_rate_model(spark, data_dir)) == [
        ("10", "Municipal", 40.0, 45.0, 40.0)
    ]
    assert collect_tuples(target_miss_model(spark, data_dir)) == [
        (2025, "10", "Municipal", 40.0, 50.0, True, 0.5)
    ]
    assert collect_tuples(pupil_literacy_model(spark, data_dir)) == [
        (1, None, None, None, 0.5)
    ]


def compute_centroid_distances(groups_pdf):
    """Return the distance from each municipality to each peer group's centroid."""
    log_features = np.log(groups_pdf[["population", "gdp_per_head", "density"]])
    scaled_features = (
        (log_features - log_features.mean()) / log_features.std(ddof=0)
    ).fillna(0)
    centroids = scaled_features.groupby(groups_pdf.peer_group).mean().reindex(range(8))
    return np.linalg.norm(scaled_features.values[:, None] - centroids.values, axis=2)


def test_peer_groups_cover_all_municipalities_with_valid_features(spark, data_dir):
    groups = municipality_peer_groups(spark, data_dir)
    columns = "co_municipio, population, gdp_per_head, density"
    condition = "gdp_per_head > 0 AND density > 0"
    expected = select(data_dir, "municipal_stats_wide", columns, condition)
    assert_same_rows(groups.drop("peer_group", "distance"), expected)
    groups = groups.toPandas()
    assert list(groups.distance) == pytest.approx(
        compute_centroid_distances(groups)[groups.index, groups.peer_group]
    )


def test_peer_groups_are_compact_and_deterministic(spark, sample_dir):
    first_run_df = municipality_peer_groups(spark, sample_dir)
    groups_pdf = first_run_df.toPandas()

    assert set(groups_pdf.peer_group) == set(range(8))
    assert (
        np.mean(
            compute_centroid_distances(groups_pdf).argmin(axis=1)
            == groups_pdf.peer_group
        )
        >= 0.95
    )
    assert np.mean(groups_pdf.distance**2) <= 1.2
    assert_same_rows(municipality_peer_groups(spark, sample_dir), first_run_df)


@pytest.mark.parametrize("sizes", ["7", "777", "12", "1223"])
def test_centroid_distances_are_zero_with_fewer_distinct_points_than_clusters(
    spark, tables, sizes
):
    combinations = product(
        enumerate(sizes), [("37", "2021"), ("93", "2022"), ("614", "2022")]
    )
    stats_rows = [
        {
            "line_no": line_no,
            "d1c": str(code),
            "d2c": variable,
            "d3c": period,
            "v": size,
        }
        for line_no, ((code, size), (variable, period)) in enumerate(combinations)
    ]
    groups_pdf = municipality_peer_groups(
        spark, tables(municipal_stats=stats_rows)
    ).toPandas()
    assert groups_pdf.peer_group.nunique() == len(set(sizes))
    assert list(groups_pdf.distance) == [0.0] * len(sizes)


def test_benchmark_compares_each_rate_with_leave_one_out_peer_mean(spark, awkward_dir):
    group_by_code = dict(
        collect_tuples(
            municipality_peer_groups(spark, awkward_dir).select(
                "co_municipio", "peer_group"
            )
        )
    )
    rate_rows = collect_tuples(
        select(
            awkward_dir, "rated_results", "ano, co_municipio, no_tp_rede, rate", "true"
        )
    )
    results = [
        ((year, network, group_by_code[code]), code, rate)
        for year, code, network, rate in rate_rows
        if code in group_by_code
    ]
    expected = []
    for cohort_key, code, rate in results:
        peer_rates = [
            other[2] for other in results if other[0] == cohort_key and other[1] != code
        ]
        comparison = (
            (fmean(peer_rates), rate - fmean(peer_rates))
            if peer_rates
            else (None, None)
        )
        expected.append(
            (cohort_key[0], code, *cohort_key[1:], rate, len(peer_rates), *comparison)
        )
    assert_same_rows(peer_group_benchmark(spark, awkward_dir), expected)
