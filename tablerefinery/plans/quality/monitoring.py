"""Maintain the quality log and build status summaries and incident reports from it.

A retried append leaves exact duplicates in the log, so every report deduplicates it first.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tablerefinery.operators.dedup import top_n_per_key
from tablerefinery.operators.ordered import (
    cumulative_sum,
    assign_ordered_slices,
    with_lag_and_lead,
)
from tablerefinery.plans.silver.results import read_typed_results
from tablerefinery.plans.specs import MUNICIPAL, utc_now
from tablerefinery.sinks.warehouse import QUALITY_LOG, Warehouse
from tablerefinery.sources.tables import read_table

_CHECK_KEY = ("table_name", "rule")


def find_failure_streaks(log_df: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures of a table and rule; `recovered_at` is null if ongoing."""
    runs_df = log_df.distinct().selectExpr(
        *_CHECK_KEY, "run_at", "failures", "status = 'FAIL' AS failed"
    )
    # Gaps and islands: a streak's failures and its recovery run share the same count of earlier passing runs.
    return (
        cumulative_sum(runs_df, _CHECK_KEY, ["run_at"], "int(NOT failed)")
        .groupBy(*_CHECK_KEY, expr("running - int(NOT failed) AS good_runs_before"))
        .agg(
            expr("min(run_at) FILTER (WHERE failed) AS started_at"),
            expr("max(run_at) FILTER (WHERE failed) AS last_failed_at"),
            expr("count_if(failed) AS failed_runs"),
            expr("max(failures) FILTER (WHERE failed) AS peak_failures"),
            expr("min(run_at) FILTER (WHERE NOT failed) AS recovered_at"),
        )
        .filter("failed_runs > 0")
        .drop("good_runs_before")
    )


def find_volume_drops(log_df: DataFrame, min_ratio: float = 0.8) -> DataFrame:
    """Return runs whose checked record count is below `min_ratio` times that of the previous run."""
    runs_df = assign_ordered_slices(log_df.distinct(), _CHECK_KEY, ["run_at"])
    return (
        with_lag_and_lead(runs_df, _CHECK_KEY, ["run_at"], ["records_checked"])
        .selectExpr(
            *_CHECK_KEY,
            "run_at",
            "status",
            "records_checked",
            "previous.records_checked AS records_before",
        )
        .filter(f"records_checked < {min_ratio} * records_before")
    )


def build_status_summary(log_df: DataFrame) -> DataFrame:
    """Summarise status per table and rule, using a top-2 and an aggregate to avoid sorting the full history."""
    runs_df = log_df.distinct()
    run_struct = "struct(status, records_checked, failures, run_at)"
    latest_runs_df = (
        top_n_per_key(runs_df, _CHECK_KEY, [desc("run_at")], 2, "age")
        .groupBy(*_CHECK_KEY)
        .agg(
            expr(f"min_by({run_struct}, age) AS latest"),
            expr(f"max({run_struct}) FILTER (WHERE age = 2) AS prior"),
        )
    )
    run_stats_df = runs_df.groupBy(*_CHECK_KEY).agg(
        expr("count(*) AS runs"),
        expr("avg(int(status = 'PASS')) AS pass_share"),
        expr("max(run_at) FILTER (WHERE status = 'PASS') AS last_pass_at"),
    )
    return latest_runs_df.join(run_stats_df, list(_CHECK_KEY)).selectExpr(
        *_CHECK_KEY,
        "latest.*",
        "latest.records_checked - prior.records_checked AS records_change",
        "latest.failures - prior.failures AS failures_change",
        "runs",
        "pass_share",
        "last_pass_at",
    )


def backfill_quality_log(warehouse: Warehouse, history_df: DataFrame) -> None:
    """Idempotently append historical rows, unmodified, to the quality log, even if it already has data."""
    warehouse.ensure_table(QUALITY_LOG, history_df.schema)
    marker_path = warehouse.location(QUALITY_LOG) / "_HISTORY_LOADED"
    if not marker_path.exists():
        # Exclude existing rows: an earlier run may have stopped after appending but before writing the marker.
        warehouse.append(
            QUALITY_LOG,
            history_df.exceptAll(
                warehouse.read(QUALITY_LOG).select(history_df.columns)
            ),
        )
        marker_path.touch()


def quality_log_append(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Backfill the quality log, append the municipal key check results and return the log."""
    warehouse = warehouse or Warehouse.scratch(spark)
    backfill_quality_log(warehouse, read_table(spark, data_dir, "dq_history"))
    warehouse.append(
        QUALITY_LOG,
        MUNICIPAL.key_quality(read_typed_results(spark, data_dir), run_at or utc_now()),
    )
    return warehouse.read(QUALITY_LOG)


def quality_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failures in the quality log into incidents, with their recovery timestamps."""
    return find_failure_streaks(read_table(spark, data_dir, "dq_history"))


def quality_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with reduced or empty input, which can pass every key rule despite missing data."""
    return find_volume_drops(read_table(spark, data_dir, "dq_history"))


def quality_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest result, change since the previous run and pass rate for each table and rule."""
    return build_status_summary(read_table(spark, data_dir, "dq_history"))
