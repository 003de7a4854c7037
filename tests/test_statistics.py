"""Tests for jobs that use approximation, sampling or iterative algorithms."""

import math
from collections import defaultdict

import pytest

from tablerefinery.plans.gold import pupils
from tablerefinery.plans.quality import pupil_feed, values
from tablerefinery.sql_files import load_sql
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import query, read_raw_rows


def test_approx_key_counts_are_within_five_percent(spark, data_dir):
    exact = defaultdict(lambda: ([], set(), set(), set()))
    for record in read_raw_rows(data_dir, "pupil_results"):
        key_values = (
            record["id_aluno"],
            record["id_escola"],
            brute_force.strip(record["co_municipio"]) or None,
        )
        for scope in (
            (("state", record["co_uf"]), ("country", None)) if record["ano"] else ()
        ):
            records, *distinct_sets = exact[record["ano"], *scope]
            records.append(record)
            for seen, value in zip(distinct_sets, key_values):
                seen.update({value} - {None})

    estimated = {
        row[:3]: row[3:]
        for row in collect_tuples(pupil_feed.approx_key_counts(spark, data_dir))
    }

    assert estimated.keys() == exact.keys()
    for group, (records, *estimates) in estimated.items():
        assert records == len(exact[group][0])
        for estimate, seen in zip(estimates, exact[group][1:]):
            assert estimate == (
                pytest.approx(len(seen), rel=0.05, abs=2) if seen else 0
            )


def test_score_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sql = f"""SELECT ano, co_uf, no_tp_rede, list(vl_proficiencia)
        FROM ({load_sql("pupil_silver_build")}) WHERE assessed GROUP BY ALL"""
    scores_by_group = {row[:3]: row[3] for row in collect_tuples(query(data_dir, sql))}

    rows = collect_tuples(pupils.approx_score_quantiles(spark, data_dir).orderBy("pct"))

    assert sorted(map(repr, (row[:4] for row in rows))) == sorted(
        repr((*group, percentile))
        for group in scores_by_group
        for percentile in (5, 25, 50, 75, 95)
    )
    previous_quantiles = defaultdict(lambda: -math.inf)
    for *group, percentile, size, score in rows:
        group_scores = scores_by_group[tuple(group)]
        assert (
            size == len(group_scores)
            and score in group_scores
            and score >= previous_quantiles[tuple(group)]
        )
        assert (
            sum(other < score for other in group_scores)
            <= (percentile + 1) * size / 100 + 1
        )
        assert (
            sum(other <= score for other in group_scores)
            >= (percentile - 1) * size / 100 - 1
        )
        previous_quantiles[tuple(group)] = score


def test_audit_sample_has_exact_stratum_sizes_and_no_position_bias(spark, data_dir):
    sql = f"""SELECT
            ano, co_municipio, no_tp_rede, co_uf, pc_aluno_alfabetizado, _source_file, sheet_row,
            count(*) OVER stratum, row_number() OVER (stratum ORDER BY file_no, sheet_row)
        FROM ({load_sql("silver_rows")}) WINDOW stratum AS (PARTITION BY ano, co_uf)"""
    positions = {
        row[:-1]: (row[-1] - 0.5) / row[-2]
        for row in collect_tuples(query(data_dir, sql))
    }

    sample_df = values.audit_sample(spark, data_dir)

    sampled_rows = collect_tuples(sample_df)
    assert (
        len(set(sampled_rows)) == len(sampled_rows)
        and set(sampled_rows) <= positions.keys()
    )
    expected_sizes = {(row[0], row[3], math.ceil(row[-1] / 50)) for row in positions}
    assert_same_rows(sample_df.groupBy("ano", "co_uf").count(), expected_sizes)
    assert abs(sum(positions[row] - 0.5 for row in sampled_rows)) <= 1.5 * math.sqrt(
        len(sampled_rows)
    )


def test_audit_sample_is_independent_of_input_order(spark, awkward_dir, tables):
    reversed_dir = tables(
        municipal_results=read_raw_rows(awkward_dir, "municipal_results")[::-1]
    )
    assert_same_rows(
        values.audit_sample(spark, reversed_dir),
        values.audit_sample(spark, awkward_dir),
    )


def test_outlier_trimming(spark, data_dir):
    sql = f"""SELECT ano, co_municipio, no_tp_rede, co_uf, pc_aluno_alfabetizado AS rate
        FROM ({load_sql("silver_rows")})
        WHERE ano IS NOT NULL AND co_uf IS NOT NULL AND co_municipio != '' AND no_tp_rede != '' AND isfinite(rate)"""
    expected = brute_force.find_trimmed_outliers(
        collect_tuples(query(data_dir, sql)), group=(0, 3), value=4
    )
    assert_same_rows(values.rate_outlier_trimming(spark, data_dir), expected)


def test_raking(spark, data_dir):
    sql = f"""SELECT ano, co_uf, co_municipio, no_tp_rede, count(*), sum(vl_peso) FILTER (assessed)
        FROM ({load_sql("pupil_silver_build")})
        WHERE co_uf IS NOT NULL AND co_municipio IS NOT NULL AND no_tp_rede IS NOT NULL
        GROUP BY ALL HAVING bool_or(assessed)"""
    expected = brute_force.compute_raking_factors(
        collect_tuples(query(data_dir, sql)), sweeps=20
    )
    assert_same_rows(pupils.absence_weight_raking(spark, data_dir), expected)
