"""End-to-end pipeline: extract landed files, load every source into silver, and join the tables into gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, struct

from tablerefinery.functions.numbers import is_finite
from tablerefinery.operators.dedup import top_n_per_key
from tablerefinery.plans.gold.features import prior_index
from tablerefinery.plans.landing.extraction import land_sources
from tablerefinery.plans.silver.context import (
    FIGURE_VARIABLES,
    GDP_PER_HEAD,
    NETWORK_KEY,
    load_figures,
    compute_weighted_socio_levels,
)
from tablerefinery.plans.silver.directories import load_directories
from tablerefinery.plans.silver.pupils import (
    LITERACY_RATE,
    deduplicate_pupil_records,
    load_microdata,
    aggregate_pupil_totals,
)
from tablerefinery.plans.silver.results import select_valid_rates
from tablerefinery.plans.specs import MUNICIPAL, SCHOOL_INDEX
from tablerefinery.plans.workbooks.build import build_silver
from tablerefinery.plans.workbooks.context import (
    load_school_index,
    load_socio_workbooks,
)
from tablerefinery.sinks.reports import report_faulty_files
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.bronze import Bronze, BronzeTables
from tablerefinery.sources.tables import read_table

RESULTS_TABLE = "gold.municipal_results"
MISSING_FILES_TABLE = "monitoring.missing_files"


def _compute_pupil_rates(microdata: DataFrame) -> DataFrame:
    """Compute enrolment and the weighted rate per result key, using each pupil's first record in the archives."""
    pupils = deduplicate_pupil_records(
        microdata.withColumn("record_no", struct("archive", "member_path", "line_no"))
    )
    return aggregate_pupil_totals(pupils, MUNICIPAL.key).selectExpr(
        *MUNICIPAL.key, "enrolled", f"{LITERACY_RATE} AS pupil_rate"
    )


def _get_latest_indicators(indicators: DataFrame) -> DataFrame:
    """Return population and GDP per capita from each latest period's first value, even if it is a placeholder."""
    variable_codes = {name: FIGURE_VARIABLES[name][1] for name in ("population", "gdp")}
    dated_indicators = indicators.filter(
        col("variable_code").isin(*variable_codes.values())
        & col("period_code").isNotNull()
    )
    order_cols = [desc("period_code"), "_source_file", "element_no"]
    pivot_exprs = (
        expr(f"min(if(variable_code = '{code}', stat_value, NULL)) AS {name}")
        for name, code in variable_codes.items()
    )
    return (
        top_n_per_key(
            dated_indicators, ["co_municipio", "variable_code"], order_cols, 1, "place"
        )
        .filter(is_finite("stat_value"))
        .groupBy("co_municipio")
        .agg(*pivot_exprs)
        .selectExpr("co_municipio", "population", f"{GDP_PER_HEAD} AS gdp_per_head")
    )


def build_gold(
    bronze: Bronze, context_files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Extract the archives in the manifest, then overwrite each source's silver table and the gold table.

    All municipal workbooks must be present and readable. Context is loaded from every readable file,
    whether or not it is in the manifest; missing and unreadable files are reported under `monitoring`.
    Each context table is unique on its join key, so the joins preserve the row count.
    """
    land_sources(bronze, warehouse)
    results = build_silver(bronze, warehouse).table.select(*MUNICIPAL.columns)
    report_faulty_files(bronze.missing("*"), warehouse, MISSING_FILES_TABLE)
    pupil_rates = _compute_pupil_rates(load_microdata(bronze, warehouse))
    indicators = _get_latest_indicators(load_figures(bronze, warehouse))
    socio_levels = compute_weighted_socio_levels(
        load_socio_workbooks(bronze.files, warehouse)
    )
    school_index = load_school_index(context_files, warehouse).select(
        *SCHOOL_INDEX.columns
    )
    municipalities = load_directories(context_files, warehouse).municipalities
    gold_df = (
        select_valid_rates(results)
        .join(pupil_rates, list(MUNICIPAL.key), "left")
        .join(socio_levels, list(NETWORK_KEY), "left")
        .join(school_index, list(NETWORK_KEY), "left")
        .join(indicators, "co_municipio", "left")
        .join(municipalities.drop("co_uf"), "co_municipio", "left")
        .fillna(0, ["enrolled"])
        .select(
            *MUNICIPAL.key,
            *(
                "co_uf",
                "rate",
                "target",
                "enrolled",
                "pupil_rate",
                "population",
                "gdp_per_head",
                "socio_level",
            ),
            prior_index().alias("prior_index"),
            "nome",
            col("microrregiao.mesorregiao.nome").alias("meso_nome"),
        )
    )
    return warehouse.replace(RESULTS_TABLE, gold_df, MUNICIPAL.partition_by)


def bronze_to_gold(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build literacy results from landed files, enriched with pupil, economic, social, school and geographic data."""
    context_files = read_table(spark, data_dir, "context_files")
    return build_gold(
        BronzeTables(spark, data_dir),
        context_files,
        warehouse or Warehouse.scratch(spark),
    )
