"""Data quality checks on key columns, and formatting of their results for the quality log."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, expr, inline, lit, struct

from tablerefinery.functions.names import quoted

# Maps each key rule to its (records checked, failures) columns from `aggregate_key_metrics`.
KEY_RULES = {
    "completude_chaves": ("distinct_keys", "null_key_cells"),
    "unicidade_chave": ("distinct_keys", "surplus_rows"),
}


def null_cells_sql(key_cols: Sequence[str]) -> str:
    """Build a SQL expression that counts the null key columns in a row. Empty strings are not null."""
    return (
        "(" + " + ".join(f"int({quoted(column)} IS NULL)" for column in key_cols) + ")"
    )


def count_missing_key_cells(key_cols: Sequence[str]) -> Column:
    """Count the key columns that are null or empty in each row."""
    return expr(
        " + ".join(
            f"int(coalesce(string({quoted(column)}), '') = '')" for column in key_cols
        )
    )


def filter_complete_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep only rows with no null or empty key column."""
    return df.filter(count_missing_key_cells(key_cols) == 0)


def count_rows_per_key(
    df: DataFrame, key_cols: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    """Count rows (`copies`) and true values of each `flags` column per key. Nulls compare as equal."""
    flag_counts = (count_if(flag).alias(flag) for flag in flags)
    return df.groupBy(*map(quoted, key_cols)).agg(
        expr("count(*) AS copies"), *flag_counts
    )


def aggregate_key_metrics(
    key_counts: DataFrame,
    key_cols: Sequence[str],
    by: Sequence[str] = (),
    flags: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the output of `count_rows_per_key`, globally or per `by` group.

    A row with two null key columns adds 2 to `null_key_cells`, and a key that occurs n times adds
    n - 1 to `surplus_rows`. Empty input produces zeros.
    """
    return key_counts.groupBy(*by).agg(
        expr("coalesce(sum(copies), 0) AS rows_read"),
        expr("count(*) AS distinct_keys"),
        expr(
            f"coalesce(sum(copies * {null_cells_sql(key_cols)}), 0) AS null_key_cells"
        ),
        expr("coalesce(sum(copies - 1), 0) AS surplus_rows"),
        *(expr(f"coalesce(sum({flag}), 0) AS {flag}") for flag in flags),
    )


def evaluate_rules(
    metrics: DataFrame, rules: Mapping[str, tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Return one result row per rule. A rule passes if it has no failures.

    `rules` maps each rule name to its (records checked, failures) columns in `metrics`.
    """
    result_structs = (
        struct(
            lit(rule).alias("rule"),
            expr(f"if({failures_col} = 0, 'PASS', 'FAIL') AS status"),
            expr(f"{checked_col} AS records_checked"),
            expr(f"{failures_col} AS failures"),
        )
        for rule, (checked_col, failures_col) in rules.items()
    )
    return metrics.select(*by, inline(array(*result_structs)))


def as_log_rows(results: DataFrame, table_name: str, run_at: datetime) -> DataFrame:
    """Add the table name and run timestamp to rule results."""
    return results.select(
        lit(table_name).alias("table_name"), "*", lit(run_at).alias("run_at")
    )


def key_quality(
    df: DataFrame, key_cols: Sequence[str], table_name: str, run_at: datetime
) -> DataFrame:
    """Check key completeness and uniqueness in a single pass and return the quality log rows.

    Failures are counted before deduplication and records after it, so failures can exceed records.
    """
    metrics = aggregate_key_metrics(count_rows_per_key(df, key_cols), key_cols)
    return as_log_rows(evaluate_rules(metrics, KEY_RULES), table_name, run_at)
