"""Update the stored municipal results incrementally as new batches land.

`merge_delivery`, `upsert_corrections` and `refresh_years` each apply one batch. The jobs that call
them treat rows landed before a cutoff as the initial load and the rest as the incremental batch.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from tablerefinery.operators.dedup import keep_first, keep_last
from tablerefinery.operators.joins import null_safe_join, where_in
from tablerefinery.operators.ordered import (
    assign_ordered_slices,
    with_lag_and_lead,
    with_running_total,
)
from tablerefinery.operators.quality import filter_complete_keys
from tablerefinery.operators.summary import group_count
from tablerefinery.plans.silver.results import (
    PASS_THROUGH_COLUMNS,
    deduplicate_results,
    read_typed_results,
)
from tablerefinery.plans.specs import MUNICIPAL, SHEET_ORDER, utc_now
from tablerefinery.session import checkpoint
from tablerefinery.sinks.keyed import KeyedTable, supersedes_stored
from tablerefinery.sinks.partitioned import OverwriteMode, write_partitioned
from tablerefinery.sinks.storage import Location
from tablerefinery.sinks.warehouse import Warehouse

DELIVERY_CUTOFF = datetime(2026, 1, 1, tzinfo=UTC)

MERGED_TABLE = "silver.indicador_municipio_merged"
CURRENT_TABLE = "silver.indicador_municipio_current"
YEARLY_TABLE = "silver.indicador_municipio_yearly"
HISTORY_TABLE = "silver.indicador_municipio_history"

_LANDING_ORDER = ("landed_at", *SHEET_ORDER)
_LINEAGE_SCHEMA = "file_no bigint, sheet_row bigint, landed_at timestamp"
_DATA_SCHEMA = f"""{MUNICIPAL.schema}, sg_uf string, no_municipio string,
    extras array<struct<header: string, kind: string, cell: string>>"""
SILVER_SCHEMA = f"""{_DATA_SCHEMA}, {_LINEAGE_SCHEMA}, _source_file string,
    ingested_at timestamp, source string, version string"""


def merged_table(warehouse: Warehouse) -> KeyedTable:
    """Return the merged silver table, which stores each row's input position to resolve merge conflicts."""
    return KeyedTable(
        warehouse.location(MERGED_TABLE),
        SILVER_SCHEMA,
        MUNICIPAL.key,
        MUNICIPAL.partition_by,
    )


def current_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the most recently landed values for each complete key."""
    schema = f"{_DATA_SCHEMA}, {_LINEAGE_SCHEMA}, source_file string"
    return KeyedTable(
        warehouse.location(CURRENT_TABLE), schema, MUNICIPAL.key, MUNICIPAL.partition_by
    )


def prepare_silver_rows(
    typed: DataFrame, to_sort: bool = False, stored: DataFrame | None = None
) -> DataFrame:
    """Return the first typed row per key with the SILVER_SCHEMA columns; see `TableSpec.first_rows`.

    Existing rows passed as `stored` are deduplicated in the same shuffle and keep their audit columns.
    """
    if stored is not None:
        existing_df = stored.withColumnRenamed("_source_file", "source_file")
        return deduplicate_results(
            existing_df.union(
                MUNICIPAL.stamped(typed, utc_now()).select(*existing_df.columns)
            ),
            to_sort,
        )
    deduplicated_df = deduplicate_results(typed, to_sort).select(
        *MUNICIPAL.columns, *PASS_THROUGH_COLUMNS, *_LANDING_ORDER, "_source_file"
    )
    return MUNICIPAL.stamped(deduplicated_df, utc_now())


def split_at_cutoff(typed: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rows into those landed before `cutoff` and those landed at or after it."""
    is_before_cutoff = col("landed_at") < cutoff
    return typed.filter(is_before_cutoff), typed.filter(~is_before_cutoff)


def join_changes(
    silver_df: DataFrame, changes: DataFrame, timestamp_column: str
) -> DataFrame:
    """Left-join stored silver rows to a merge's `changes`; the added columns are null for untouched rows.

    Rows whose `timestamp_column` precedes the earliest change cannot match, so they skip the join's shuffle.
    """
    min_change_time = changes.agg(F.min(timestamp_column)).scalar()
    is_recent = coalesce(col(timestamp_column) >= min_change_time, lit(False))
    joined_df = null_safe_join(
        silver_df.filter(is_recent),
        changes.drop(timestamp_column),
        MUNICIPAL.key,
        "left",
    )
    return joined_df.unionByName(silver_df.filter(~is_recent), allowMissingColumns=True)


def _with_outcome(stored: DataFrame, changes: DataFrame, otherwise: str) -> DataFrame:
    outcomes = changes.select(*MUNICIPAL.key, "landed_at", "outcome")
    return join_changes(stored, outcomes, "landed_at").fillna(otherwise, ["outcome"])


def merge_delivery(table: KeyedTable, typed: DataFrame) -> DataFrame:
    """Merge typed rows, keeping the first per key, and return the written rows with their `outcome`.

    A late-arriving file that comes earlier in the input order replaces stored rows, so the table
    always matches a full rebuild. The merge is idempotent.
    """

    def resolve_by_input_order(joined_df: DataFrame) -> DataFrame:
        upserts = joined_df.filter(supersedes_stored(SHEET_ORDER, "<"))
        return upserts.withColumn(
            "outcome", expr("if(stored._file IS NULL, 'inserted', 'replaced')")
        )

    return table.merge(
        prepare_silver_rows(typed, to_sort=not table.exists()), resolve_by_input_order
    )


def upsert_corrections(table: KeyedTable, typed: DataFrame) -> DataFrame:
    """Upsert the most recently landed row per key and return the written rows with their `outcome`.

    Rows that have an incomplete key or are no newer than the stored row are ignored.
    """
    values_match_sql = " AND ".join(
        f"{column} <=> stored.{column}" for column in ("co_uf", *MUNICIPAL.measures)
    )
    outcome_sql = f"CASE WHEN stored IS NULL THEN 'inserted' WHEN {values_match_sql} THEN 'unchanged' ELSE 'updated' END"

    def resolve_by_landing_order(joined_df: DataFrame) -> DataFrame:
        return joined_df.filter(supersedes_stored(_LANDING_ORDER, ">")).withColumn(
            "outcome", expr(outcome_sql)
        )

    latest_df = keep_last(
        filter_complete_keys(typed, MUNICIPAL.key), MUNICIPAL.sort_key, _LANDING_ORDER
    )
    return table.merge(
        latest_df.select(
            *MUNICIPAL.columns, *PASS_THROUGH_COLUMNS, *_LANDING_ORDER, "source_file"
        ),
        resolve_by_landing_order,
    )


def refresh_years(location: Location, typed: DataFrame, years: DataFrame) -> None:
    """Rebuild the partitions for `years` from all typed rows, leaving other partitions untouched."""
    rebuilt_df = prepare_silver_rows(where_in(typed, "ano", years))
    write_partitioned(
        rebuilt_df, location, MUNICIPAL.partition_by, OverwriteMode.WRITTEN_PARTITIONS
    )


def silver_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = DELIVERY_CUTOFF,
) -> DataFrame:
    """Merge the rows landed since `cutoff` into the silver table, with the same result as a full rebuild.

    Returns the merged table, each key marked `inserted`, `replaced` or `kept`.
    """
    table = merged_table(warehouse or Warehouse.scratch(spark))
    initial_df, incremental_df = split_at_cutoff(
        read_typed_results(spark, data_dir), cutoff
    )
    if not table.exists():
        merge_delivery(table, initial_df)
    in_existing_partition = table.may_be_stored()
    changes = merge_delivery(table, incremental_df).filter(in_existing_partition)
    stored = table.read()
    new_partitions_df = stored.filter(~in_existing_partition).withColumn(
        "outcome", lit("inserted")
    )
    merged_df = _with_outcome(
        stored.filter(in_existing_partition), changes, otherwise="kept"
    ).unionByName(new_partitions_df)
    return merged_df.select(*MUNICIPAL.columns, *SHEET_ORDER, "outcome")


def silver_correction_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = DELIVERY_CUTOFF,
) -> DataFrame:
    """Upsert the rows landed since `cutoff` into a current-values table, keeping the latest row per key.

    Returns the final table, each key marked `inserted`, `updated` or `unchanged`.
    """
    table = current_table(warehouse or Warehouse.scratch(spark))
    initial_df, incremental_df = split_at_cutoff(
        read_typed_results(spark, data_dir), cutoff
    )
    if not table.exists():
        upsert_corrections(table, initial_df)
    changes = upsert_corrections(table, incremental_df)
    current_df = _with_outcome(table.read(), changes, otherwise="unchanged")
    return current_df.select(*MUNICIPAL.columns, "source_file", "landed_at", "outcome")


def silver_year_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = DELIVERY_CUTOFF,
) -> DataFrame:
    """Rebuild only the silver year partitions with rows landed since `cutoff`, and report row counts per year."""
    location = (warehouse or Warehouse.scratch(spark)).location(YEARLY_TABLE)
    typed = read_typed_results(spark, data_dir)
    initial_df, incremental_df = split_at_cutoff(typed, cutoff)
    load_marker = location / "_LOADED"
    if not load_marker.exists():
        write_partitioned(
            prepare_silver_rows(initial_df),
            location,
            MUNICIPAL.partition_by,
            OverwriteMode.WHOLE_TABLE,
        )
        load_marker.touch()

    counts_before = checkpoint(
        group_count(location.read_parquet(SILVER_SCHEMA), "ano", True, "rows_before")
    )
    affected_years = incremental_df.selectExpr("ano", "true AS rewritten").distinct()
    refresh_years(location, typed, affected_years)

    counts_after = (
        location.read_parquet(SILVER_SCHEMA)
        .groupBy("ano")
        .agg(
            count("*").alias("rows_after"),
            count_if(col("landed_at") >= cutoff).alias("rows_from_new"),
        )
    )
    report = null_safe_join(
        null_safe_join(counts_after, counts_before, ["ano"], "left"),
        affected_years,
        ["ano"],
        "left",
    )
    return report.fillna({"rewritten": False, "rows_before": 0}).select(
        "ano", "rewritten", "rows_before", "rows_after", "rows_from_new"
    )


def result_revision_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of literacy rates, with a validity interval for each published version.

    A new version starts whenever the rate differs from the previously landed one, even if it reverts
    to an older value. The intervals for a key have no gaps or overlaps.
    """
    key, order_by = MUNICIPAL.key, ["landed_at"]
    valid_df = filter_complete_keys(read_typed_results(spark, data_dir), key)
    landed_rates = keep_first(
        valid_df, [*MUNICIPAL.sort_key, *order_by], SHEET_ORDER
    ).selectExpr(*key, "landed_at", "pc_aluno_alfabetizado AS rate", "source_file")
    lag_lead_df = with_lag_and_lead(
        assign_ordered_slices(landed_rates, key, order_by),
        key,
        order_by,
        ["rate", "landed_at"],
    )
    is_new_version_sql = "int(previous IS NULL OR previous.rate IS DISTINCT FROM rate)"
    versions = (
        with_running_total(lag_lead_df, key, order_by, is_new_version_sql)
        .groupBy(*key, expr("int(running) AS version_no"))
        .agg(
            expr("min(rate) AS rate"),
            expr("min_by(source_file, landed_at) AS source_file"),
            expr("min(landed_at) AS valid_from"),
            expr("max_by(following.landed_at, landed_at) AS valid_to"),
        )
    )
    return (warehouse or Warehouse.scratch(spark)).replace(
        HISTORY_TABLE, versions, MUNICIPAL.partition_by
    )
