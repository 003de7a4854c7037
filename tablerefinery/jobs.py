"""Registry of the jobs that the CLI can run by name."""

from tablerefinery.plans.gold.comparisons import (
    context_correlations,
    socio_quintile_gap,
    state_rank_changes,
)
from tablerefinery.plans.gold.features import gold_municipal_features
from tablerefinery.plans.gold.from_files import bronze_to_gold
from tablerefinery.plans.gold.pupils import (
    absence_weight_raking,
    approx_score_quantiles,
    literacy_rollup,
    school_literacy_rates,
    score_spread_by_municipality,
)
from tablerefinery.plans.gold.targets import target_attainment, target_projection_2030
from tablerefinery.plans.landing.audit import (
    duplicate_landed_files,
    landing_audit,
    pending_archives,
)
from tablerefinery.plans.landing.extraction import (
    archive_expand,
    bronze_landing_run,
    extraction_repair,
)
from tablerefinery.plans.models.municipal import literacy_rate_model, target_miss_model
from tablerefinery.plans.models.peer_groups import (
    municipality_peer_groups,
    peer_group_benchmark,
)
from tablerefinery.plans.models.pupils import pupil_literacy_model
from tablerefinery.plans.quality.keys import (
    duplicate_conflicts,
    missing_code_repair,
    network_name_variants,
    quality_by_file,
    quality_report,
)
from tablerefinery.plans.quality.monitoring import (
    quality_failure_streaks,
    quality_latest_status,
    quality_log_append,
    quality_volume_drops,
)
from tablerefinery.plans.quality.pupil_feed import (
    approx_key_counts,
    pupil_resend_impact,
)
from tablerefinery.plans.quality.reconciliation import (
    municipal_rate_reconciliation,
    state_rate_reconciliation,
)
from tablerefinery.plans.quality.values import (
    audit_sample,
    coercion_loss_report,
    coverage_gaps,
    measure_profile,
    quality_value_rules,
    rate_outlier_trimming,
)
from tablerefinery.plans.rehearsals import quality_log_rehearsal, snapshot_rehearsal
from tablerefinery.plans.silver.context import (
    municipal_stats_wide,
    municipality_dimension,
    school_index_long,
    socio_silver_build,
    stats_json_load,
)
from tablerefinery.plans.silver.directories import directory_json_load
from tablerefinery.plans.silver.evolution import silver_schema_evolution
from tablerefinery.plans.silver.extras import mixed_columns_to_text, mixed_type_profile
from tablerefinery.plans.silver.maintenance import (
    result_revision_history,
    silver_correction_upsert,
    silver_incremental_merge,
    silver_year_refresh,
)
from tablerefinery.plans.silver.pupils import microdata_archive_load, pupil_silver_build
from tablerefinery.plans.silver.results import (
    partitioned_silver,
    results_typed,
    silver_keep_first,
    silver_preview,
    silver_quarantine_build,
    silver_year_summary,
    snapshot_silver,
    state_silver_build,
)
from tablerefinery.plans.silver.steps import (
    duplicate_key_rows,
    integer_cells,
    log_key_checks,
    measure_cells,
    null_key_cells,
    partitions_in_order,
    pupil_record_files,
    row_counts,
    rows_per_partition,
    rows_per_year,
    stacked_results,
    stamped_rows,
    surviving_positions,
    text_cells,
    year_partitions,
    years_loaded,
)
from tablerefinery.plans.silver.withdrawal import silver_file_withdrawal
from tablerefinery.plans.workbooks.build import (
    bronze_to_silver,
    silver_build_log,
    silver_catalog_build,
    silver_notebook_build,
    silver_snapshot_build,
    socio_workbook_build,
    workbook_family_build,
)
from tablerefinery.plans.workbooks.context import school_index_archive_load
from tablerefinery.plans.workbooks.inspection import (
    workbook_preflight,
    workbook_scan,
    workbook_union_schema,
)
from tablerefinery.plans.workbooks.steps import (
    build_preview,
    checked_inputs,
    header_kinds,
    trimmed_headers,
    united_workbooks,
)
from tablerefinery.streaming.landed_files import (
    stream_archive_expand,
    stream_workbook_ingest,
)
from tablerefinery.streaming.pupil_rates import stream_pupil_rates
from tablerefinery.streaming.sheet_rows import (
    stream_quality_daily,
    stream_silver_keep_first,
)

JOBS = {
    job.__name__: job
    for job in (
        landing_audit,
        pending_archives,
        duplicate_landed_files,
        bronze_landing_run,
        archive_expand,
        extraction_repair,
        bronze_to_silver,
        silver_catalog_build,
        silver_snapshot_build,
        silver_notebook_build,
        silver_build_log,
        workbook_family_build,
        socio_workbook_build,
        workbook_scan,
        workbook_union_schema,
        workbook_preflight,
        checked_inputs,
        trimmed_headers,
        header_kinds,
        united_workbooks,
        build_preview,
        directory_json_load,
        school_index_archive_load,
        municipality_dimension,
        stats_json_load,
        municipal_stats_wide,
        socio_silver_build,
        school_index_long,
        mixed_type_profile,
        mixed_columns_to_text,
        silver_incremental_merge,
        silver_correction_upsert,
        silver_year_refresh,
        silver_file_withdrawal,
        silver_schema_evolution,
        result_revision_history,
        microdata_archive_load,
        pupil_silver_build,
        results_typed,
        silver_keep_first,
        silver_preview,
        silver_year_summary,
        partitioned_silver,
        snapshot_silver,
        state_silver_build,
        silver_quarantine_build,
        pupil_record_files,
        stacked_results,
        integer_cells,
        text_cells,
        measure_cells,
        stamped_rows,
        row_counts,
        null_key_cells,
        duplicate_key_rows,
        surviving_positions,
        years_loaded,
        year_partitions,
        rows_per_year,
        rows_per_partition,
        partitions_in_order,
        log_key_checks,
        quality_report,
        quality_by_file,
        duplicate_conflicts,
        missing_code_repair,
        network_name_variants,
        quality_log_append,
        quality_failure_streaks,
        quality_volume_drops,
        quality_latest_status,
        approx_key_counts,
        pupil_resend_impact,
        municipal_rate_reconciliation,
        state_rate_reconciliation,
        coercion_loss_report,
        measure_profile,
        quality_value_rules,
        coverage_gaps,
        rate_outlier_trimming,
        audit_sample,
        state_rank_changes,
        socio_quintile_gap,
        context_correlations,
        bronze_to_gold,
        gold_municipal_features,
        literacy_rollup,
        school_literacy_rates,
        score_spread_by_municipality,
        approx_score_quantiles,
        absence_weight_raking,
        target_attainment,
        target_projection_2030,
        literacy_rate_model,
        target_miss_model,
        municipality_peer_groups,
        peer_group_benchmark,
        pupil_literacy_model,
        stream_workbook_ingest,
        stream_archive_expand,
        stream_pupil_rates,
        stream_silver_keep_first,
        stream_quality_daily,
        snapshot_rehearsal,
        quality_log_rehearsal,
    )
}
