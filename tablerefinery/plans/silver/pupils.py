"""Load and clean the assessment microdata, the largest table in the warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tablerefinery.functions.names import is_archive
from tablerefinery.functions.numbers import is_finite, to_integer, to_number
from tablerefinery.functions.text import stripped, stripped_or_null
from tablerefinery.operators.dedup import keep_first
from tablerefinery.operators.quality import (
    KEY_RULES,
    as_log_rows,
    count_rows_per_key,
    aggregate_key_metrics,
    evaluate_rules,
)
from tablerefinery.plans.specs import utc_now
from tablerefinery.session import checkpoint
from tablerefinery.sinks.reports import report_faulty_files
from tablerefinery.sinks.warehouse import QUALITY_LOG, Warehouse
from tablerefinery.sources.archives import read_archive_line_blocks
from tablerefinery.sources.bronze import Bronze, BronzeTables
from tablerefinery.sources.delimited import parse_line_blocks
from tablerefinery.sources.files import split_corrupt_files
from tablerefinery.sources.tables import read_table

# The pupil ID comes first because sorting is fastest with a high-cardinality leading column.
PUPIL_KEY = ("id_aluno", "ano")

# Weighted means over the output of `aggregate_pupil_totals`; null for groups with no assessed pupils.
LITERACY_RATE = (
    "CASE WHEN assessed_pupils > 0 THEN 100 * try_divide(literate_weight, weight) END"
)
MEAN_SCORE = "CASE WHEN assessed_pupils > 0 THEN try_divide(weighted_score, weight) END"

PUPIL_TABLE = "silver.alunos"
PUPIL_QUARANTINE = "quarantine.alunos"
MICRODATA_TABLE = "silver.microdados"
MICRODATA_QUARANTINE = "quarantine.microdados"
UNREADABLE_MICRODATA = "monitoring.unreadable_microdata"


def _to_flag(text: str) -> Column:
    return to_integer(text).try_cast("int")


_MICRODATA_PARSERS = {
    "ano": to_integer,
    "id_aluno": to_integer,
    "co_uf": to_integer,
    "co_municipio": stripped,
    "id_escola": to_integer,
    "no_tp_rede": stripped,
    "in_presenca": _to_flag,
    "vl_peso": to_number,
    "vl_proficiencia": to_number,
    "in_alfabetizado": _to_flag,
}


def deduplicate_pupil_records(records: DataFrame) -> DataFrame:
    """Keep the first record per pupil and year, and add an `assessed` flag.

    A pupil is assessed if present, with a literacy flag of 0 or 1, a finite score and a finite positive weight.
    """
    is_complete = expr("in_presenca = 1 AND in_alfabetizado IN (0, 1) AND vl_peso > 0")
    is_assessed = is_complete & is_finite("vl_proficiencia") & is_finite("vl_peso")
    return keep_first(
        records.dropna(subset=PUPIL_KEY), PUPIL_KEY, ["record_no"]
    ).select(
        expr("bigint(ano) AS ano"),
        "id_aluno",
        "co_uf",
        stripped_or_null("co_municipio").alias("co_municipio"),
        "id_escola",
        stripped_or_null("no_tp_rede").alias("no_tp_rede"),
        "in_presenca",
        "vl_peso",
        "vl_proficiencia",
        "in_alfabetizado",
        "record_no",
        coalesce(is_assessed, lit(False)).alias("assessed"),
    )


def silver_pupils(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver pupil records directly from the raw table."""
    return deduplicate_pupil_records(read_table(spark, data_dir, "pupil_results"))


def aggregate_pupil_totals(
    pupils: DataFrame, group_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute pupil counts and weighted sums per group. Unlike rates, these are additive across groups."""
    return pupils.groupBy(*group_by).agg(
        expr("count(*) AS enrolled"),
        expr("count_if(assessed) AS assessed_pupils"),
        expr("sum(if(assessed, vl_peso, 0)) AS weight"),
        expr("sum(if(assessed, vl_peso * in_alfabetizado, 0)) AS literate_weight"),
        expr("sum(if(assessed, vl_peso * vl_proficiencia, 0)) AS weighted_score"),
        *aggregates,
    )


def load_microdata(bronze: Bronze, warehouse: Warehouse) -> DataFrame:
    """Overwrite the microdata table with the rows of every CSV file in the microdata archives.

    Each archive is extracted once and its line blocks are repartitioned, so that a single large
    archive is parsed in parallel.
    """
    archives = bronze.files.filter(
        col("nome").startswith("microdados_") & is_archive("nome")
    )
    repartitioned_blocks = read_archive_line_blocks(archives, ".csv").repartition(
        "nome", "member_path", "first_line_no"
    )
    blocks, corrupt_files = split_corrupt_files(checkpoint(repartitioned_blocks))
    report_faulty_files(corrupt_files, warehouse, UNREADABLE_MICRODATA)

    lineage_columns = ("archive", "member_path", "line_no")
    lines = parse_line_blocks(blocks, list(_MICRODATA_PARSERS))
    warehouse.replace(
        MICRODATA_QUARANTINE,
        lines.filter("NOT accepted").select(*lineage_columns, "line"),
    )
    fields = (parse(name).alias(name) for name, parse in _MICRODATA_PARSERS.items())
    return warehouse.replace(
        MICRODATA_TABLE,
        lines.filter("accepted").select(*lineage_columns, *fields),
        ["ano"],
    )


def microdata_archive_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the pupil CSV files inside the landed archives into one typed table, partitioned by year.

    Schema drift between files is allowed. Lines with too few or too many fields are quarantined, and
    unreadable archives are reported by name.
    """
    return load_microdata(
        BronzeTables(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )


def pupil_silver_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one record per pupil and year, log key quality and quarantine records with an incomplete key.

    The input is shuffled only once: key metrics are derived from the input, silver and quarantine row counts.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    records = read_table(spark, data_dir, "pupil_results")
    rejected_df = warehouse.replace(
        PUPIL_QUARANTINE, records.filter("ano IS NULL OR id_aluno IS NULL")
    )
    pupils = warehouse.replace(PUPIL_TABLE, deduplicate_pupil_records(records), ["ano"])
    key_metrics = (
        aggregate_key_metrics(count_rows_per_key(rejected_df, PUPIL_KEY), PUPIL_KEY)
        .withColumn("distinct_keys", col("distinct_keys") + pupils.count())
        .withColumn("surplus_rows", records.count() - col("distinct_keys"))
    )
    warehouse.append(
        QUALITY_LOG,
        as_log_rows(evaluate_rules(key_metrics, KEY_RULES), PUPIL_TABLE, utc_now()),
    )
    return pupils
