"""Profile the raw pupil feed before deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablerefinery.functions.text import stripped_or_null
from tablerefinery.plans.silver.pupils import PUPIL_KEY
from tablerefinery.sources.tables import read_table

# 2^14 HyperLogLog registers give a standard error of 0.8%, and small cardinalities are exact.
_HLL_LG_CONFIG_K = 14


def estimate_key_counts(raw_df: DataFrame) -> DataFrame:
    """Count records and estimate distinct pupils, schools and municipalities at state and country level.

    A single pass builds HyperLogLog sketches per year and state. Country-level estimates come from
    the union of those sketches, so a value that appears in two states is counted once.
    """
    columns_by_metric = {
        "approx_pupils": "id_aluno",
        "approx_schools": "id_escola",
        "approx_municipalities": "code",
    }
    state_sketches_df = (
        raw_df.filter("ano IS NOT NULL")
        .withColumn("code", stripped_or_null("co_municipio"))
        .groupBy("ano", "co_uf")
        .agg(
            expr("count(*) AS records"),
            *(
                expr(f"hll_sketch_agg({column}, {_HLL_LG_CONFIG_K}) AS {metric}")
                for metric, column in columns_by_metric.items()
            ),
        )
    )
    return (
        state_sketches_df.withColumn(
            "geo_level", expr("explode(array('state', 'country'))")
        )
        .groupBy(
            expr("bigint(ano) AS ano"),
            "geo_level",
            expr("if(geo_level = 'state', co_uf, NULL) AS co_uf"),
        )
        .agg(
            expr("sum(records) AS records"),
            *(
                expr(f"hll_sketch_estimate(hll_union_agg({metric})) AS {metric}")
                for metric in columns_by_metric
            ),
        )
    )


def summarise_resends(raw_df: DataFrame) -> DataFrame:
    """Count pupils, resent pupils and first-to-last record changes, by year and the first record's state."""
    result_struct = "struct(co_uf, vl_proficiencia AS score, in_alfabetizado AS label)"
    return (
        raw_df.dropna(subset=PUPIL_KEY)
        .groupBy(*PUPIL_KEY)
        .agg(
            expr("min(record_no) < max(record_no) AS resent"),
            expr(f"min_by({result_struct}, record_no) AS kept"),
            expr(f"max_by({result_struct}, record_no) AS latest"),
        )
        .groupBy(expr("bigint(ano) AS ano"), expr("kept.co_uf AS co_uf"))
        .agg(
            expr("count(*) AS pupils"),
            expr("count_if(resent) AS resent"),
            expr("count_if(kept.score IS DISTINCT FROM latest.score) AS score_changed"),
            expr("count_if(kept.label = 0 AND latest.label = 1) AS became_literate"),
            expr("count_if(kept.label = 1 AND latest.label = 0) AS became_illiterate"),
        )
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a low-cost duplicate and coverage check on the raw pupil feed using approximate distinct counts."""
    return estimate_key_counts(read_table(spark, data_dir, "pupil_results"))


def pupil_resend_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many corrected scores and labels are lost by keeping each pupil's first record."""
    return summarise_resends(read_table(spark, data_dir, "pupil_results"))
