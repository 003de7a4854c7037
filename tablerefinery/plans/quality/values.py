"""Value-level quality checks on municipal results, including cast failures, invalid values and outliers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablerefinery.functions.numbers import is_finite, is_number
from tablerefinery.functions.text import stripped
from tablerefinery.operators.profiling import describe_values
from tablerefinery.operators.quality import (
    as_log_rows,
    evaluate_rules,
    filter_complete_keys,
)
from tablerefinery.operators.sampling import stratified_sample
from tablerefinery.operators.trimming import find_outliers
from tablerefinery.plans.silver.results import silver_rows
from tablerefinery.plans.specs import MUNICIPAL, utc_now
from tablerefinery.session import checkpoint
from tablerefinery.sinks.warehouse import QUALITY_LOG, Warehouse
from tablerefinery.sources.tables import MEASURES, TARGETS, read_table

RESULT_YEARS = (2023, 2024, 2025)

_CAST_FAILURE_CAUSE = r"""CASE
    WHEN text = '' THEN 'blank'
    WHEN text = '-' THEN 'dash'
    WHEN left(text, 1) IN ('<', '>') THEN 'bound'
    WHEN endswith(text, '%') THEN 'percent'
    WHEN text RLIKE r'\A[+-]?\d++,\d++\z' THEN 'decimal_comma'
    ELSE 'other' END"""


def summarise_cast_failures(raw_df: DataFrame) -> DataFrame:
    """Count non-null values that fail numeric casting, by column and cause, with the most frequent raw string."""
    cast_failures_df = (
        raw_df.unpivot([], [*MUNICIPAL.integers, *MEASURES], "column_name", "raw_text")
        .filter(~is_number("raw_text"))
        .groupBy("column_name", "raw_text")
        .agg(expr("count(*) AS uses"))
    )
    return (
        cast_failures_df.withColumn("text", stripped("raw_text"))
        .groupBy("column_name", expr(f"{_CAST_FAILURE_CAUSE} AS cause"))
        .agg(
            expr("sum(uses) AS cells"),
            expr("count(*) AS distinct_texts"),
            expr("min_by(raw_text, struct(-uses, raw_text)) AS top_text"),
        )
    )


def profile_measures(silver_df: DataFrame) -> DataFrame:
    """Run `describe_values` for each year and measure, including all-null measures."""
    return describe_values(
        silver_df.unpivot("ano", list(MEASURES), "measure", "value"),
        ["ano", "measure"],
        "value",
    )


def check_values(
    silver_df: DataFrame, municipalities_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Return four quality log rows in one pass: percent range, non-decreasing targets, known code and matching state."""
    directory_df = municipalities_df.selectExpr(
        "co_municipio", "co_uf AS listed_uf", "true AS listed"
    )
    measures_sql = ", ".join(MEASURES)
    has_decreasing_targets = " OR ".join(
        f"{target} < array_max(array({', '.join(TARGETS[:index])}))"
        for index, target in enumerate(TARGETS[1:], start=1)
    )
    metrics_df = silver_df.join(directory_df, "co_municipio", "left").selectExpr(
        "count(*) AS all_rows",
        f"count_if(least({measures_sql}) < 0 OR greatest({measures_sql}) > 100) AS out_of_range",
        f"count_if({has_decreasing_targets}) AS falling_targets",
        "count_if(co_municipio != '') AS with_code",
        "count_if(co_municipio != '' AND listed IS NULL) AS unknown_code",
        "count(co_uf, listed_uf) AS with_both_states",
        "count_if(co_uf != listed_uf) AS other_state",
    )
    rules = {
        "faixa_percentual": ("all_rows", "out_of_range"),
        "metas_crescentes": ("all_rows", "falling_targets"),
        "municipio_conhecido": ("with_code", "unknown_code"),
        "uf_consistente": ("with_both_states", "other_state"),
    }
    return as_log_rows(evaluate_rules(metrics_df, rules), MUNICIPAL.table, run_at)


def find_coverage_gaps(
    silver_df: DataFrame,
    municipalities_df: DataFrame,
    years: Sequence[int] = RESULT_YEARS,
) -> DataFrame:
    """Find municipality-year pairs where no network has a row (`no_row`) or a rate from 0 to 100 (`no_rate`)."""
    years_sql = ", ".join(f"{year}L" for year in years)
    coverage_df = (
        silver_df.filter(f"ano IN ({years_sql})")
        .groupBy("co_municipio")
        .agg(
            expr("collect_set(ano) AS years_with_row"),
            expr(
                "collect_set(ano) FILTER (WHERE pc_aluno_alfabetizado BETWEEN 0 AND 100) AS covered"
            ),
        )
    )
    return (
        municipalities_df.join(coverage_df, "co_municipio", "left")
        .withColumn(
            "ano",
            expr(
                f"explode(array_except(array({years_sql}), coalesce(covered, array())))"
            ),
        )
        .selectExpr(
            "co_municipio",
            "ano",
            "co_uf",
            "if(array_contains(years_with_row, ano), 'no_rate', 'no_row') AS gap",
            "array_max(filter(covered, year -> year < ano)) AS last_covered_year",
        )
    )


def find_outlier_rates(silver_df: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Return the finite rates that `find_outliers` flags within each year and state.

    Trimming is iterative because a large data entry error inflates the variance and masks smaller ones.
    """
    rates_df = (
        filter_complete_keys(silver_df, [*MUNICIPAL.key, "co_uf"])
        .selectExpr(*MUNICIPAL.key, "co_uf", "pc_aluno_alfabetizado AS rate")
        .filter(is_finite("rate"))
    )
    return find_outliers(rates_df, ["ano", "co_uf"], "rate", num_stddevs)


def sample_for_audit(
    silver_df: DataFrame, sampling_interval: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a sample stratified by year and state. Change `seed` to get a different sample."""
    population_df = silver_df.selectExpr(
        *MUNICIPAL.key,
        "co_uf",
        "pc_aluno_alfabetizado AS rate",
        "_source_file",
        "sheet_row",
    )
    return stratified_sample(
        population_df, ["ano", "co_uf"], MUNICIPAL.key, sampling_interval, seed
    )


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw strings that numeric coercion silently converts to null, by column and cause."""
    return summarise_cast_failures(read_table(spark, data_dir, "municipal_results"))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each silver measure per year to detect missing columns or drift between releases."""
    return profile_measures(silver_rows(spark, data_dir))


def quality_value_rules(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append range, target-order and directory check results to the quality log. Failures are non-blocking."""
    municipalities_df = read_table(spark, data_dir, "municipalities")
    results_df = checkpoint(
        check_values(silver_rows(spark, data_dir), municipalities_df, utc_now())
    )
    (warehouse or Warehouse.scratch(spark)).append(QUALITY_LOG, results_df)
    return results_df


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List municipalities in the directory that have no valid literacy rate for a year."""
    return find_coverage_gaps(
        silver_rows(spark, data_dir), read_table(spark, data_dir, "municipalities")
    )


def rate_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier literacy rates by iteratively trimming each state and year until no outliers remain."""
    return find_outlier_rates(silver_rows(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of each year and state, with lineage, to check against the source workbooks."""
    return sample_for_audit(silver_rows(spark, data_dir))
