"""Check the municipal business key for completeness and uniqueness, and report the source and impact of violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, min_by, struct

from tablerefinery.functions.text import normalize_text, stripped
from tablerefinery.operators.dedup import keep_first
from tablerefinery.operators.fuzzy import join_within_one_edit
from tablerefinery.operators.joins import salted_join
from tablerefinery.operators.quality import aggregate_key_metrics, filter_complete_keys
from tablerefinery.operators.summary import group_count
from tablerefinery.plans.silver.results import read_typed_results
from tablerefinery.plans.specs import MUNICIPAL, SHEET_ORDER, utc_now
from tablerefinery.session import checkpoint
from tablerefinery.sources.tables import MEASURES, read_table


def compute_key_counts_by_file(typed_df: DataFrame) -> DataFrame:
    """Compute key metrics per file, counting each row as kept, a within-file duplicate or a cross-file duplicate."""
    key_cols = MUNICIPAL.key
    keys_by_file_df = checkpoint(
        typed_df.groupBy("source_file", *key_cols).agg(
            expr("count(*) AS copies"),
            expr("min(struct(file_no, sheet_row)) AS first_row"),
        )
    )
    retained_counts_df = (
        keep_first(keys_by_file_df, key_cols, ["first_row"])
        .groupBy("source_file")
        .agg(expr("count(*) AS kept"))
    )
    return (
        aggregate_key_metrics(keys_by_file_df, key_cols, by=["source_file"])
        .join(retained_counts_df, "source_file", "left")
        .selectExpr(
            "source_file",
            "rows_read",
            "null_key_cells",
            "surplus_rows AS repeats_within",
            "coalesce(kept, 0) AS rows_kept",
            "distinct_keys - coalesce(kept, 0) AS lost_to_other_files",
        )
    )


def find_conflicts(typed_df: DataFrame) -> DataFrame:
    """Return one row per dropped duplicate and measure whose non-null value differs from the retained row's.

    Each row is compared only with the retained row for its key, not with other duplicates.
    """
    key_cols = MUNICIPAL.key
    valid_df = checkpoint(
        filter_complete_keys(typed_df, key_cols).select(
            *key_cols, *SHEET_ORDER, "source_file", *MEASURES
        )
    )
    first_row = min_by(struct("source_file", *MEASURES), struct(*SHEET_ORDER))
    retained_df = (
        valid_df.groupBy(*key_cols)
        .agg(first_row.alias("kept"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    comparisons = ", ".join(
        f"struct('{name}' AS measure, kept.{name} AS old, {name} AS new)"
        for name in MEASURES
    )
    return (
        salted_join(valid_df, retained_df, key_cols)
        .selectExpr("*", f"inline(array({comparisons}))")
        .filter("new IS NOT NULL AND new IS DISTINCT FROM old")
        .selectExpr(
            *SHEET_ORDER,
            "measure",
            *key_cols,
            "kept.source_file AS kept_file",
            "source_file AS dropped_file",
            "old AS kept_value",
            "new AS dropped_value",
        )
        .distinct()
    )


def match_missing_codes(typed_df: DataFrame, municipalities_df: DataFrame) -> DataFrame:
    """Fuzzy-match rows that have a name but no code against their state's municipality directory.

    Matching ignores case and accents and allows an edit distance of at most one. A row is `repaired`
    if exactly one municipality is closest, otherwise `ambiguous` or `unmatched`. Names are
    deduplicated on both sides first, so repeated or shared names do not cause join fan-out.
    """
    missing_code_df = typed_df.filter("coalesce(co_municipio, '') = ''").filter(
        stripped("no_municipio") != ""
    )
    normalised_df = checkpoint(
        missing_code_df.select(
            *SHEET_ORDER, "co_uf", normalize_text("no_municipio").alias("name")
        ).distinct()
    )
    directory_df = (
        municipalities_df.select(
            "co_uf", "co_municipio", normalize_text("nome").alias("listed_name")
        )
        .groupBy("co_uf", "listed_name")
        .agg(expr("count(*) AS namesakes"), expr("min(co_municipio) AS code"))
    )
    join_keys = ["co_uf", "name"]
    candidates_df = (
        join_within_one_edit(
            normalised_df.select(*join_keys).distinct(),
            directory_df,
            ["co_uf"],
            "name",
            "listed_name",
        )
        .groupBy(*join_keys, "distance")
        .agg(expr("sum(namesakes) AS candidates"), expr("min(code) AS code"))
    )
    return salted_join(
        normalised_df,
        keep_first(candidates_df, join_keys, ["distance"]),
        join_keys,
        "left",
    ).selectExpr(
        *SHEET_ORDER,
        "CASE WHEN candidates = 1 THEN 'repaired' WHEN candidates > 1 THEN 'ambiguous' ELSE 'unmatched' END AS outcome",
        "if(candidates = 1, code, NULL) AS co_municipio",
        "distance",
        "coalesce(candidates, 0) AS candidates",
    )


def find_network_variants(typed_df: DataFrame) -> DataFrame:
    """Find network names that differ from the most frequent spelling only in case, accents or Unicode form."""
    counts_df = group_count(typed_df, "no_tp_rede", keep_null=False, name="rows_read")
    spellings_df = checkpoint(
        counts_df.withColumn("folded", normalize_text("no_tp_rede"))
    )
    canonical_df = spellings_df.groupBy("folded").agg(
        expr("min_by(no_tp_rede, struct(-rows_read, no_tp_rede)) AS usual_spelling")
    )
    variants_df = spellings_df.join(canonical_df, "folded").filter(
        "no_tp_rede != usual_spelling"
    )
    return variants_df.select("no_tp_rede", "usual_spelling", "rows_read")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the business key for nulls and duplicates, returning one quality log row for each check."""
    return MUNICIPAL.key_quality(read_typed_results(spark, data_dir), utc_now())


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace null keys and duplicates back to their source workbook."""
    return compute_key_counts_by_file(read_typed_results(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values dropped by keep-first deduplication that conflict with the retained row."""
    return find_conflicts(read_typed_results(spark, data_dir))


def missing_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing municipality codes by matching names against the directory of the row's state."""
    return match_missing_codes(
        read_typed_results(spark, data_dir),
        read_table(spark, data_dir, "municipalities"),
    )


def network_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt network names, which create distinct keys and so hide duplicates from the uniqueness check."""
    return find_network_variants(read_typed_results(spark, data_dir))
