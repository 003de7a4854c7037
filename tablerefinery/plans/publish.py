"""Final steps shared by all silver builds: cast raw rows, validate keys, deduplicate and write."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

import pyarrow as pa
from pyspark.sql import DataFrame

from tablerefinery.operators.conform import has_invalid_integer, require_integers
from tablerefinery.operators.quality import (
    KEY_RULES,
    as_log_rows,
    count_rows_per_key,
    aggregate_key_metrics,
    evaluate_rules,
)
from tablerefinery.operators.summary import preview
from tablerefinery.plans.specs import SHEET_ORDER, TableSpec, utc_now
from tablerefinery.sinks.warehouse import QUALITY_LOG, Warehouse

QUALITY_SNAPSHOT = "silver.dq_results"


class Mode(StrEnum):
    """Whether a build writes to catalog tables or Parquet snapshots."""

    CATALOG = "catalog"
    FILE = "file"


@dataclass(frozen=True)
class SilverBuild:
    """The published table and quality results, with row counts before and after deduplication."""

    table: DataFrame
    quality: DataFrame
    rows_read: int
    rows_written: int


def _validate(
    raw_df: DataFrame, spec: TableSpec, order_cols: Sequence[str]
) -> pa.Table:
    """Return key metrics, checking integer columns in the same pass and raising on fractional values."""
    flag_cols = ["_bad_integer"]
    typed_df = spec.typed(
        raw_df.withColumn("_bad_integer", has_invalid_integer(spec.integers)),
        strict=False,
    )
    key_metrics = aggregate_key_metrics(
        count_rows_per_key(typed_df, spec.key, flag_cols), spec.key, flags=flag_cols
    ).toArrow()
    if key_metrics["_bad_integer"][0].as_py():
        require_integers(raw_df, spec.integers, lineage=[*order_cols, "_source_file"])
    return key_metrics


def publish_silver(
    raw_df: DataFrame,
    spec: TableSpec,
    warehouse: Warehouse,
    mode: Mode = Mode.CATALOG,
    order_cols: Sequence[str] = SHEET_ORDER,
    run_at: datetime | None = None,
    further_rules: DataFrame | None = None,
    with_preview: bool = False,
) -> SilverBuild:
    """Cast, timestamp and publish the first row per key by `order_cols`, dropping those columns.

    Catalog mode appends the quality results to the log, then overwrites the partitioned table. File
    mode overwrites the table snapshot, then the quality snapshot. A fractional value in an integer column
    fails the run before any write and reports its `_source_file`. Quality rule failures are non-blocking.

    The results in `further_rules` are logged with the key checks. `with_preview` also writes the
    first rows in input order to the `<table>_preview` snapshot for manual inspection.
    """
    run_at = run_at or utc_now()
    key_metrics = _validate(raw_df, spec, order_cols)
    key_checks_df = evaluate_rules(
        raw_df.sparkSession.createDataFrame(key_metrics), KEY_RULES
    )
    quality_df = as_log_rows(
        key_checks_df if further_rules is None else key_checks_df.union(further_rules),
        spec.table,
        run_at,
    )
    deduplicated_df = spec.stamped(
        spec.first_rows(spec.typed(raw_df), order_cols), run_at
    )
    if Mode(mode) is Mode.CATALOG:
        warehouse.append(QUALITY_LOG, quality_df.coalesce(1))
        published_df = warehouse.replace(
            spec.table, deduplicated_df.drop(*order_cols), spec.partition_by
        )
    else:
        published_df = warehouse.snapshot(spec.table, deduplicated_df.drop(*order_cols))
        quality_df = warehouse.snapshot(QUALITY_SNAPSHOT, quality_df.coalesce(1))
    if with_preview:
        warehouse.snapshot(
            f"{spec.table}_preview", preview(deduplicated_df, order_cols)
        )
    return SilverBuild(
        published_df,
        quality_df,
        key_metrics["rows_read"][0].as_py(),
        key_metrics["distinct_keys"][0].as_py(),
    )
