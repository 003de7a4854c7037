"""Maintain the silver table and daily data quality metrics from a stream of raw municipal sheet rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct

from tablerefinery.operators.joins import where_in
from tablerefinery.operators.quality import (
    KEY_RULES,
    count_rows_per_key,
    aggregate_key_metrics,
    evaluate_rules,
)
from tablerefinery.plans.specs import MUNICIPAL, SHEET_ORDER
from tablerefinery.sinks.batches import BatchTable
from tablerefinery.sinks.keyed import KeyedTable, supersedes_stored
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.tables import stream_table
from tablerefinery.streaming.runner import Pace, run_stream

STREAMED_TABLE = "silver.indicador_municipio_streamed"
DAILY_QUALITY_TABLE = "monitoring.dq_daily"
DAILY_KEYS_TABLE = "monitoring.dq_daily_keys"

_KEY = MUNICIPAL.key
_VALUE_COLUMNS = tuple(
    column for column in (*MUNICIPAL.columns, *SHEET_ORDER) if column not in _KEY
)


def _read_typed_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return MUNICIPAL.typed(
        stream_table(spark, data_dir, "municipal_results", pace.files_per_batch)
    )


def _reduce_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Deduplicate a batch to the first row per key, adding the key's row count and latest landing time."""
    return (
        batch_df.groupBy(*MUNICIPAL.sort_key)
        .agg(
            min_by(struct(*_VALUE_COLUMNS), struct(*SHEET_ORDER)).alias("first_row"),
            F.expr("count(*) AS rows_seen"),
            F.expr("max(landed_at) AS last_landed_at"),
        )
        .selectExpr(
            *_KEY,
            "first_row.*",
            "rows_seen",
            "last_landed_at",
            f"{batch_id}L AS last_batch_no",
        )
    )


def _merge_with_stored(paired: DataFrame) -> DataFrame:
    unprocessed_rows = paired.filter(supersedes_stored(["last_batch_no"], ">"))
    merge_exprs = {
        column: f"if(wins, {column}, stored.{column})" for column in _VALUE_COLUMNS
    } | {
        "rows_seen": "rows_seen + coalesce(stored.rows_seen, 0)",
        "last_landed_at": "greatest(last_landed_at, stored.last_landed_at)",
    }
    flagged_rows = unprocessed_rows.withColumn(
        "wins", supersedes_stored(SHEET_ORDER, "<")
    )
    return flagged_rows.withColumns(
        {column: F.expr(expr) for column, expr in merge_exprs.items()}
    )


def stream_silver_keep_first(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert streamed rows into the silver table, tracking each key's row count and latest landing time.

    The first row in source order is kept, even if it arrives last. Each stored row tracks the last
    batch applied to it, so replaying that batch has no effect.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    schema = f"""{MUNICIPAL.schema}, file_no bigint, sheet_row bigint,
        rows_seen bigint, last_landed_at timestamp, last_batch_no bigint"""
    table = KeyedTable(
        warehouse.location(STREAMED_TABLE), schema, _KEY, MUNICIPAL.partition_by
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(_reduce_batch(batch_df, batch_id), _merge_with_stored)

    rows = _read_typed_stream(spark, data_dir, pace).select(
        *_KEY, *_VALUE_COLUMNS, "landed_at"
    )
    run_stream(rows, merge_batch, warehouse, STREAMED_TABLE, pace)
    return table.read().drop("last_batch_no")


def stream_quality_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Monitor key completeness and uniqueness per UTC landing day over a stream of raw rows.

    Each batch appends its row counts per day and key to a log, sorted by day to enable data
    skipping. Metrics for the affected days are then recomputed from that log, so a late row is
    checked against all keys of its landing day, however old that day is.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    key_log = BatchTable(
        warehouse.location(DAILY_KEYS_TABLE),
        "landing_day date, ano bigint, co_municipio string, no_tp_rede string, copies bigint",
    )
    results_table = KeyedTable(
        warehouse.location(DAILY_QUALITY_TABLE),
        "landing_day date, rule string, status string, records_checked bigint, failures bigint",
        key=("landing_day", "rule"),
    )

    def update_daily_metrics(keys: DataFrame, batch_id: int) -> None:
        batch_counts = key_log.write(
            batch_id,
            count_rows_per_key(keys, keys.columns).sortWithinPartitions("landing_day"),
        )
        key_counts = (
            where_in(key_log.read(before=batch_id + 1), "landing_day", batch_counts)
            .groupBy(*keys.columns)
            .agg(F.expr("sum(copies) AS copies"))
        )
        metrics = aggregate_key_metrics(key_counts, _KEY, by=["landing_day"])
        results_table.upsert(evaluate_rules(metrics, KEY_RULES, by=["landing_day"]))

    # Derive the date from epoch seconds so that it is independent of the session time zone.
    landing_day = "date_from_unix_date(int(floor(unix_seconds(landed_at) / 86400))) AS landing_day"
    dated_keys = _read_typed_stream(spark, data_dir, pace).selectExpr(
        landing_day, *_KEY
    )
    run_stream(dated_keys, update_daily_metrics, warehouse, DAILY_QUALITY_TABLE, pace)
    return results_table.read()
