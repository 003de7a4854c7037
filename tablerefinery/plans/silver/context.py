"""Clean the silver context tables for literacy results: geography, economy, census and schools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tablerefinery.functions.names import matches_pattern
from tablerefinery.functions.numbers import (
    is_finite,
    is_number,
    to_finite_number,
    to_number,
)
from tablerefinery.functions.text import stripped
from tablerefinery.operators.conform import normalize_text
from tablerefinery.operators.dedup import keep_first
from tablerefinery.operators.quality import filter_complete_keys
from tablerefinery.plans.specs import SOCIO, utc_now
from tablerefinery.sinks.reports import report_faulty_files
from tablerefinery.sinks.warehouse import QUALITY_LOG, Warehouse
from tablerefinery.sources.bronze import Bronze, BronzeTables
from tablerefinery.sources.json_arrays import read_json_arrays
from tablerefinery.sources.tables import INDEX_EDITIONS, read_table

# Composite key identifying a school network within a municipality.
NETWORK_KEY = ("co_municipio", "no_tp_rede")

GEOGRAPHY_TABLE = "silver.municipios"
FIGURES_TABLE = "silver.estatisticas_municipais"
INVALID_FIGURE_FILES = "monitoring.invalid_figure_files"

# Maps each statistic to its (period, variable code) in the source data.
FIGURE_VARIABLES = {
    "gdp": ("2021", "37"),
    "farming_share": ("2021", "516"),
    "industry_share": ("2021", "520"),
    "government_share": ("2021", "528"),
    "services_share": ("2021", "6574"),
    "population": ("2022", "93"),
    "area": ("2022", "6318"),
    "density": ("2022", "614"),
}
# GDP is published in thousands.
GDP_PER_HEAD = "CASE WHEN population > 0 THEN 1000 * gdp / population END"


def municipality_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten the nested municipality and state directories into one geography table."""
    municipalities = normalize_text(
        read_table(spark, data_dir, "municipalities"), ["nome"]
    ).selectExpr(
        "co_municipio",
        "nome",
        "microrregiao.id AS micro_id",
        "microrregiao.nome AS micro_nome",
        "microrregiao.mesorregiao.id AS meso_id",
        "microrregiao.mesorregiao.nome AS meso_nome",
        "co_uf",
    )
    states = read_table(spark, data_dir, "federal_states").selectExpr(
        "id",
        "sigla AS uf_sigla",
        "nome AS uf_nome",
        "regiao.id AS regiao_id",
        "regiao.sigla AS regiao_sigla",
        "regiao.nome AS regiao_nome",
    )
    geography = municipalities.join(states, expr("co_uf = id"), "left").drop("id")
    return (warehouse or Warehouse.scratch(spark)).replace(GEOGRAPHY_TABLE, geography)


def load_figures(bronze: Bronze, warehouse: Warehouse) -> DataFrame:
    """Overwrite the statistics table from the economic and census files, skipping each file's header element."""
    files = bronze.files.filter(
        matches_pattern("nome", "pib_municipal_*.json", "censo_*.json")
    )
    elements, invalid_files = read_json_arrays(
        files, "D1C string, D2C string, D3C string, MN string, V string"
    )
    report_faulty_files(invalid_files, warehouse, INVALID_FIGURE_FILES)
    stats_df = (
        elements.filter("element_no > 0")
        .select("nome", "element_no", "element.*")
        .select(
            expr("nome AS _source_file"),
            "element_no",
            stripped("D1C").alias("co_municipio"),
            expr("D2C AS variable_code"),
            expr("D3C AS period_code"),
            expr("MN AS unit"),
            to_number("V").alias("stat_value"),
            when(~is_number("V"), col("V")).alias("marker"),
        )
    )
    return warehouse.replace(FIGURES_TABLE, stats_df)


def stats_json_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the landed economic and census JSON files into one typed statistics table.

    Non-numeric values are preserved in `marker`. Invalid files are skipped and reported.
    """
    return load_figures(
        BronzeTables(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )


def municipal_stats_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the economic and census statistics from long format to one row per municipality.

    For duplicate statistics, the first row is used even if it holds only a non-numeric marker.
    """
    when_clauses = " ".join(
        f"WHEN d3c = '{period}' AND d2c = '{code}' THEN '{name}'"
        for name, (period, code) in FIGURE_VARIABLES.items()
    )
    long_df = read_table(spark, data_dir, "municipal_stats").select(
        stripped("d1c").alias("co_municipio"),
        expr(f"CASE {when_clauses} END AS figure"),
        "line_no",
        to_finite_number("v").alias("value"),
    )
    first_values = (
        expr(f"min_by(value, line_no) FILTER (WHERE figure = '{name}') AS {name}")
        for name in FIGURE_VARIABLES
    )
    return (
        long_df.filter("co_municipio != '' AND figure IS NOT NULL")
        .groupBy("co_municipio")
        .agg(*first_values)
        .withColumn("gdp_per_head", expr(GDP_PER_HEAD))
    )


def compute_weighted_socio_levels(levels: DataFrame) -> DataFrame:
    """Aggregate per-location rows into a pupil-weighted socio-economic level per municipality and network."""
    is_valid = is_finite("qt_alunos") & is_finite("media_nivel") & expr("qt_alunos > 0")
    return (
        filter_complete_keys(levels, NETWORK_KEY)
        .withColumn("usable_pupils", when(is_valid, col("qt_alunos")))
        .groupBy(*NETWORK_KEY)
        .agg(
            expr("count(usable_pupils) AS locations"),
            expr("coalesce(sum(usable_pupils), 0) AS pupils"),
            expr(
                "sum(usable_pupils * media_nivel) / sum(usable_pupils) AS socio_level"
            ),
        )
    )


def socio_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first raw row per location and apply `compute_weighted_socio_levels`."""
    return compute_weighted_socio_levels(
        keep_first(
            SOCIO.typed(read_table(spark, data_dir, "socio_levels")),
            SOCIO.key,
            ["line_no"],
        )
    )


def socio_silver_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one pupil-weighted socio-economic level per municipality and network, and log key quality."""
    warehouse = warehouse or Warehouse.scratch(spark)
    typed_df = SOCIO.typed(read_table(spark, data_dir, "socio_levels"))
    warehouse.append(QUALITY_LOG, SOCIO.key_quality(typed_df, utc_now()))
    return warehouse.replace(SOCIO.table, socio_rows(spark, data_dir))


def school_index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first index row per municipality and network, parsing each edition as a finite number or null."""
    index_df = filter_complete_keys(
        normalize_text(read_table(spark, data_dir, "school_index"), NETWORK_KEY),
        NETWORK_KEY,
    )
    edition_columns = {
        f"vl_{edition}": to_finite_number(f"vl_{edition}") for edition in INDEX_EDITIONS
    }
    return (
        keep_first(index_df, NETWORK_KEY, ["line_no"])
        .withColumns(edition_columns)
        .drop("line_no")
    )


def school_index_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the school quality index to one row per municipality, network and edition, dropping null values."""
    stack_args = ", ".join(f"{edition}L, vl_{edition}" for edition in INDEX_EDITIONS)
    return (
        school_index_rows(spark, data_dir)
        .selectExpr(
            *NETWORK_KEY,
            f"stack({len(INDEX_EDITIONS)}, {stack_args}) AS (edition, index_value)",
        )
        .filter("index_value IS NOT NULL")
    )
