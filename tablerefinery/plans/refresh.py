"""Full refresh from the raw tables: publish silver once, then build every report from it."""

import logging

from pyspark.sql import DataFrame

from tablerefinery.plans.gold import comparisons, features, targets
from tablerefinery.plans.gold import pupils as pupil_statistics
from tablerefinery.plans.quality import monitoring, reconciliation, values
from tablerefinery.plans.silver import context
from tablerefinery.plans.silver.pupils import pupil_silver_build
from tablerefinery.plans.silver.results import partitioned_silver, state_silver_build
from tablerefinery.plans.specs import MUNICIPAL, utc_now
from tablerefinery.sinks.warehouse import QUALITY_LOG, Warehouse
from tablerefinery.sources.tables import read_table

log = logging.getLogger(__name__)


def refresh_warehouse(data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the silver, gold and monitoring tables, and return the quality status summary.

    Standalone jobs derive their input from the raw tables. Here the reports read the materialised
    silver tables instead, so the raw rows are cast and deduplicated only once.
    """
    spark = warehouse.spark

    def publish(
        table_name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        log.info("Publishing %s", table_name)
        return warehouse.replace(table_name, df, partition_by)

    log.info("Publishing the silver tables")
    silver_df = partitioned_silver(spark, data_dir, warehouse)
    state_silver_df = state_silver_build(spark, data_dir, warehouse)
    pupils_df = pupil_silver_build(spark, data_dir, warehouse)
    socio_df = context.socio_silver_build(spark, data_dir, warehouse)
    municipalities_df = context.municipality_dimension(spark, data_dir, warehouse)
    stats_df = publish(
        "silver.indicadores_contexto", context.municipal_stats_wide(spark, data_dir)
    )
    school_index_df = publish(
        "silver.indice_escolar", context.school_index_rows(spark, data_dir)
    )

    enriched_df = features.join_context(silver_df, stats_df, socio_df, school_index_df)
    gold_df = publish(features.GOLD_TABLE, enriched_df, MUNICIPAL.partition_by)
    publish("gold.target_attainment", targets.compute_target_attainment(silver_df))
    publish("gold.target_projection", targets.project_trends(silver_df))
    publish("gold.state_ranks", comparisons.rank_within_states(silver_df))
    publish("gold.socio_quintiles", comparisons.compare_quintiles(silver_df, socio_df))
    publish("gold.context_correlations", comparisons.correlate_context(gold_df))
    publish(
        "gold.literacy_rollup",
        pupil_statistics.aggregate_by_geo_level(
            pupils_df, read_table(spark, data_dir, "federal_states")
        ),
    )
    publish("gold.school_rates", pupil_statistics.compute_school_rates(pupils_df))
    publish("gold.score_spread", pupil_statistics.compute_score_percentiles(pupils_df))

    warehouse.append(
        QUALITY_LOG, values.check_values(silver_df, municipalities_df, utc_now())
    )
    publish("monitoring.measure_profile", values.profile_measures(silver_df))
    publish(
        "monitoring.coverage_gaps",
        values.find_coverage_gaps(silver_df, municipalities_df),
    )
    publish("monitoring.implausible_rates", values.find_outlier_rates(silver_df))
    publish(
        "monitoring.municipal_reconciliation",
        reconciliation.reconcile_with_pupils(silver_df, pupils_df),
    )
    publish(
        "monitoring.state_reconciliation",
        reconciliation.reconcile_with_states(silver_df, state_silver_df),
    )
    publish(
        "monitoring.failure_streaks",
        monitoring.find_failure_streaks(warehouse.read(QUALITY_LOG)),
    )
    return publish(
        "monitoring.status_board",
        monitoring.build_status_summary(warehouse.read(QUALITY_LOG)),
    )
