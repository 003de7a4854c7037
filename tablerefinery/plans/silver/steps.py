"""Standalone jobs for the cleaning and counting steps of the silver build.

Each job runs one operator on the raw sheet rows, which helps isolate the cause of unexpected output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablerefinery.operators import conform, summary
from tablerefinery.operators.quality import count_rows_per_key, aggregate_key_metrics
from tablerefinery.plans.silver.results import silver_rows, read_typed_results
from tablerefinery.plans.specs import MUNICIPAL, SHEET_ORDER, SOCIO, STATE, utc_now
from tablerefinery.sinks.warehouse import QUALITY_LOG, Warehouse
from tablerefinery.sources.tables import read_table


def _apply_step_to_raw(
    spark: SparkSession,
    data_dir: str,
    step: Callable[..., DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    raw_aliases = (f"{column} AS raw_{column}" for column in columns)
    raw_df = read_table(spark, data_dir, "municipal_results").selectExpr(
        *SHEET_ORDER, *raw_aliases, *columns
    )
    return step(raw_df, columns)


def _compute_key_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_key_metrics(
        count_rows_per_key(read_typed_results(spark, data_dir), MUNICIPAL.key),
        MUNICIPAL.key,
    )


def pupil_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file of each pupil record, since the feed has no lineage columns."""
    tagged_df = conform.tag_source_file(read_table(spark, data_dir, "pupil_results"))
    return tagged_df.select("record_no", "received_at", "_source_file")


def stacked_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the municipal and state results by column name, filling missing columns with null."""
    dfs = (
        read_table(spark, data_dir, name)
        for name in ("municipal_results", "state_results")
    )
    return conform.union_by_name([conform.trim_column_names(df) for df in dfs])


def integer_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and state columns before and after integer coercion."""
    return _apply_step_to_raw(
        spark, data_dir, conform.coerce_integers, MUNICIPAL.integers
    )


def text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and network columns before and after text normalization."""
    return _apply_step_to_raw(spark, data_dir, conform.normalize_text, MUNICIPAL.texts)


def measure_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measure columns before and after numeric coercion."""
    return _apply_step_to_raw(
        spark, data_dir, conform.coerce_measures, MUNICIPAL.measures
    )


def stamped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage and audit columns that each raw row would be loaded with."""
    df = read_table(spark, data_dir, "municipal_results").select(
        *SHEET_ORDER, "source_file"
    )
    return MUNICIPAL.stamped(df, utc_now())


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows before and after deduplication."""
    return _compute_key_counters(spark, data_dir).selectExpr(
        "rows_read", "distinct_keys AS rows_kept"
    )


def null_key_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null values in the key columns before deduplication."""
    return _compute_key_counters(spark, data_dir).select("null_key_cells")


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by deduplication."""
    return _compute_key_counters(spark, data_dir).select("surplus_rows")


def surviving_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file and row number retained for each key after deduplication."""
    return silver_rows(spark, data_dir).select(
        *MUNICIPAL.key, "_source_file", *SHEET_ORDER
    )


def years_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct non-null years in the silver rows."""
    return summary.distinct_count(
        read_typed_results(spark, data_dir), "ano", keep_null=False, name="years"
    )


def year_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver table's partitions: one per distinct year, including null."""
    return summary.distinct_count(
        read_typed_results(spark, data_dir), "ano", keep_null=True, name="years"
    )


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows per non-null year, sorted by year ascending."""
    counts_df = summary.group_count(
        silver_rows(spark, data_dir), "ano", keep_null=False, name="qtd"
    )
    return summary.sort_by_key(counts_df, "ano")


def rows_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows per year, including null."""
    return summary.group_count(silver_rows(spark, data_dir), "ano", keep_null=True)


def partitions_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver row counts sorted by year ascending, nulls first."""
    return summary.sort_by_key(rows_per_partition(spark, data_dir), "ano")


def log_key_checks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the municipal, state and socio-economic key checks to the quality log and return the log."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_at = utc_now()
    specs = {
        "municipal_results": MUNICIPAL,
        "state_results": STATE,
        "socio_levels": SOCIO,
    }
    for name, spec in specs.items():
        warehouse.append(
            QUALITY_LOG,
            spec.key_quality(spec.typed(read_table(spark, data_dir, name)), run_at),
        )
    return warehouse.read(QUALITY_LOG)
