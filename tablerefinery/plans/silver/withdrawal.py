"""Remove the rows of withdrawn workbooks from the silver table, as if the files had never been listed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tablerefinery.operators.joins import lookup_join, null_safe_join, where_in
from tablerefinery.plans.silver.maintenance import (
    join_changes,
    merge_delivery,
    merged_table,
    prepare_silver_rows,
)
from tablerefinery.plans.silver.results import read_typed_results
from tablerefinery.plans.specs import MUNICIPAL
from tablerefinery.session import checkpoint
from tablerefinery.sinks.batches import BatchTable
from tablerefinery.sinks.warehouse import Warehouse

WITHDRAWN_FILES = "silver.withdrawn_files"


def find_superseded_files(df: DataFrame) -> DataFrame:
    """Return each `source_file` X.xlsx for which a revision X_v2.xlsx was also delivered."""
    files_df = checkpoint(df.select("source_file").distinct())
    originals_df = files_df.filter("endswith(source_file, '_v2.xlsx')").selectExpr(
        "left(source_file, length(source_file) - length('_v2.xlsx')) || '.xlsx' AS source_file"
    )
    return files_df.join(originals_df, "source_file", "left_semi")


def withdraw_files(
    warehouse: Warehouse, typed_df: DataFrame, files: DataFrame
) -> DataFrame:
    """Remove the rows of each `source_file` in `files` from the merged table.

    Each affected key falls back to its first row in `typed_df` from a file not withdrawn in this or
    any earlier run, and is deleted if there is none. Returns the affected keys with their `outcome`,
    `withdrawn_file` and new `ingested_at`. Withdrawing a file is idempotent.
    """
    table = merged_table(warehouse)
    withdrawal_log = BatchTable(
        warehouse.location(WITHDRAWN_FILES), "source_file string"
    )
    withdrawal_log.write(withdrawal_log.next_batch_no(), files.select("source_file"))
    withdrawn_df = withdrawal_log.read().select("source_file")

    affected_df = checkpoint(
        where_in(
            table.read(), "_source_file", withdrawn_df.toDF("_source_file")
        ).select(*table.key)
    )
    active_df = lookup_join(typed_df, withdrawn_df, ["source_file"], "left_anti")
    updates_df = checkpoint(
        prepare_silver_rows(lookup_join(active_df, affected_df, table.key, "left_semi"))
    )
    deletes_df = null_safe_join(affected_df, updates_df, table.key, "left_anti")
    source_df = updates_df.unionByName(deletes_df, allowMissingColumns=True).withColumn(
        "deleted", isnull("sheet_row")
    )
    changes_df = table.merge(
        source_df,
        lambda df: df.withColumn("withdrawn_file", col("stored._source_file")),
    )
    outcome_expr = "if(deleted, 'deleted', 'replaced') AS outcome"
    return changes_df.selectExpr(
        *table.key, outcome_expr, "withdrawn_file", "ingested_at"
    )


def silver_file_withdrawal(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Withdraw the given workbooks from silver, defaulting to all superseded workbooks.

    If the table does not exist, it is first built from all rows. Returns every key present before
    the withdrawal with its current values, marked `kept`, `replaced` or `deleted`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    typed_df = read_typed_results(spark, data_dir)
    table = merged_table(warehouse)
    if not table.exists():
        merge_delivery(table, typed_df)
    files_df = (
        find_superseded_files(typed_df)
        if files is None
        else spark.createDataFrame(list(zip(files)), "source_file string")
    )
    changes_df = withdraw_files(warehouse, typed_df, files_df)
    replaced_df = changes_df.filter("outcome = 'replaced'")
    remaining_df = join_changes(table.read(), replaced_df, "ingested_at").fillna(
        "kept", ["outcome"]
    )
    all_keys_df = remaining_df.unionByName(
        changes_df.filter("outcome = 'deleted'"), allowMissingColumns=True
    )
    return all_keys_df.select(
        *table.key,
        "outcome",
        "withdrawn_file",
        "co_uf",
        *MUNICIPAL.measures,
        "_source_file",
        "sheet_row"
    )
