"""Build the silver results from sheet rows that have already been decoded into strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from tablerefinery.functions.numbers import is_invalid_integer, to_integer
from tablerefinery.functions.text import stripped_or_null
from tablerefinery.operators.dedup import keep_first
from tablerefinery.operators.quality import count_rows_per_key, filter_complete_keys
from tablerefinery.operators.summary import preview, sort_by_key, with_totals
from tablerefinery.plans.publish import Mode, publish_silver
from tablerefinery.plans.specs import MUNICIPAL, SHEET_ORDER, STATE, utc_now
from tablerefinery.session import checkpoint
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.tables import TARGET_YEARS, read_table

QUARANTINE_TABLE = "quarantine.indicador_municipio"

# Raw municipal columns that are stored unchanged.
PASS_THROUGH_COLUMNS = ("sg_uf", "no_municipio", "extras")


def read_typed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw municipal rows, casting the declared columns and passing the rest through."""
    return MUNICIPAL.typed(read_table(spark, data_dir, "municipal_results"))


def deduplicate_results(typed_df: DataFrame, to_sort: bool = False) -> DataFrame:
    """Keep the first typed municipal row per key and rename `source_file` to `_source_file`."""
    return MUNICIPAL.first_rows(typed_df, to_sort=to_sort).withColumnRenamed(
        "source_file", "_source_file"
    )


def _with_year_target(df: DataFrame) -> DataFrame:
    """Add `own_target` from the target column matching each row's year, unless it already exists."""
    if "own_target" in df.columns:
        return df
    when_clauses = " ".join(
        f"WHEN {year} THEN meta_final_{year}" for year in TARGET_YEARS
    )
    return df.withColumn("own_target", expr(f"CASE ano {when_clauses} END"))


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated municipal rows directly from the raw table.

    `own_target` is derived before the shuffle, so reports avoid parsing and shuffling the other six targets.
    """
    return deduplicate_results(_with_year_target(read_typed_results(spark, data_dir)))


def select_valid_rates(silver_df: DataFrame) -> DataFrame:
    """Select the silver rows valid for analysis: those with a complete key and a `rate` from 0 to 100.

    `target` is the target for the row's year and `final_target` is the 2030 target. Each is null
    if it falls outside that range.
    """
    return (
        filter_complete_keys(_with_year_target(silver_df), MUNICIPAL.key)
        .filter("pc_aluno_alfabetizado BETWEEN 0 AND 100")
        .selectExpr(
            *MUNICIPAL.key,
            "co_uf",
            "pc_aluno_alfabetizado AS rate",
            "if(own_target BETWEEN 0 AND 100, own_target, NULL) AS target",
            "if(meta_final_2030 BETWEEN 0 AND 100, meta_final_2030, NULL) AS final_target",
        )
    )


def results_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce raw municipal cells to integers, stripped text keys and numeric measures.

    Non-numeric values become null. A fractional year or state code fails the run because it
    indicates shifted columns rather than a missing value.
    """
    return read_typed_results(spark, data_dir).select(
        *SHEET_ORDER, "source_file", *MUNICIPAL.columns
    )


def silver_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first typed row per year, municipality and network, and add the audit columns."""
    columns = (
        *MUNICIPAL.columns,
        "sg_uf",
        "no_municipio",
        *SHEET_ORDER,
        "_source_file",
    )
    return MUNICIPAL.stamped(silver_rows(spark, data_dir).select(*columns), utc_now())


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first 20 silver rows in input order."""
    silver_df = silver_rows(spark, data_dir).select(
        *SHEET_ORDER, "_source_file", *MUNICIPAL.columns
    )
    return preview(silver_df, SHEET_ORDER)


def silver_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows per non-null year, with overall totals for rows read, rows kept and years loaded."""
    yearly_counts = checkpoint(
        count_rows_per_key(read_typed_results(spark, data_dir), MUNICIPAL.key)
        .groupBy("ano")
        .agg(expr("count(*) AS qtd"), expr("sum(copies) AS copies"))
    )
    summary = with_totals(
        yearly_counts,
        rows_read="sum(copies)",
        total_rows="sum(qtd)",
        years_loaded="count(ano)",
    )
    return sort_by_key(summary.filter("ano IS NOT NULL").drop("copies"), "ano")


def _publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, mode: Mode
) -> DataFrame:
    raw_df = read_table(spark, data_dir, "municipal_results").selectExpr(
        *MUNICIPAL.columns,
        *PASS_THROUGH_COLUMNS,
        "source_file AS _source_file",
        *SHEET_ORDER,
    )
    return publish_silver(
        raw_df, MUNICIPAL, warehouse or Warehouse.scratch(spark), mode
    ).table


def partitioned_silver(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the partitioned silver table from sheet rows instead of workbooks, and read it back."""
    return _publish(spark, data_dir, warehouse, Mode.CATALOG)


def snapshot_silver(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the silver snapshot from sheet rows instead of workbooks, and read it back."""
    return _publish(spark, data_dir, warehouse, Mode.FILE)


def state_silver_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the silver job on the state results: cast types, log key quality, deduplicate and publish."""
    raw_df = read_table(spark, data_dir, "state_results").selectExpr(
        *STATE.key,
        "sg_uf",
        *STATE.measures,
        "source_file AS _source_file",
        *SHEET_ORDER,
    )
    return publish_silver(raw_df, STATE, warehouse or Warehouse.scratch(spark)).table


def silver_quarantine_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the first valid row per complete key, and quarantine all other rows with a rejection reason.

    Invalid rows do not fail the run. The quarantine table keeps all raw columns; the returned
    DataFrame has only the lineage, reason and raw key columns.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_df = read_table(spark, data_dir, "municipal_results")
    # An invalid year is cast to null, so the key completeness check already filters it out.
    valid_df = filter_complete_keys(
        MUNICIPAL.typed(raw_df.filter(~is_invalid_integer("co_uf")), strict=False),
        MUNICIPAL.key,
    )
    columns = (*MUNICIPAL.columns, *PASS_THROUGH_COLUMNS, *SHEET_ORDER, "_source_file")
    accepted_df = MUNICIPAL.stamped(
        deduplicate_results(valid_df).select(*columns), utc_now()
    )
    published_df = warehouse.replace(
        MUNICIPAL.table, accepted_df, MUNICIPAL.partition_by
    )

    null_key_count = sum(
        key_column.isNull().cast("int")
        for key_column in (to_integer("ano"), *map(stripped_or_null, MUNICIPAL.texts))
    )
    reason = (
        when(is_invalid_integer("ano") | is_invalid_integer("co_uf"), "bad_integer")
        .when(null_key_count == len(MUNICIPAL.key), "no_key")
        .when(null_key_count > 0, "incomplete_key")
        .otherwise("duplicate_key")
    )
    # Reject all unpublished rows. Anti-join on input position to avoid skew from hot keys.
    distinct_df = keep_first(raw_df, SHEET_ORDER, SHEET_ORDER)
    rejected_df = distinct_df.join(
        published_df, list(SHEET_ORDER), "left_anti"
    ).withColumn("reason", reason)
    return warehouse.replace(QUARANTINE_TABLE, rejected_df).selectExpr(
        *SHEET_ORDER,
        "source_file",
        "reason",
        *(f"{column} AS raw_{column}" for column in MUNICIPAL.key),
    )
