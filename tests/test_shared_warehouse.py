"""Integration tests for jobs that run sequentially against a shared warehouse."""

import pytest

from tablerefinery.plans.gold.features import GOLD_TABLE, gold_municipal_features
from tablerefinery.plans.landing.audit import landing_audit, pending_archives
from tablerefinery.plans.landing.extraction import bronze_landing_run, extraction_repair
from tablerefinery.plans.quality.monitoring import quality_log_append
from tablerefinery.plans.silver.results import state_silver_build
from tablerefinery.sinks.storage import Location
from tablerefinery.streaming.landed_files import stream_archive_expand
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.faults import stopping_at
from tests.support.files import build_zip
from tests.support.tables import make_landed_file_rows, manifest, sheet_row, utc


def test_landing_audit_repair_streaming_and_quality_jobs_share_state(
    spark, tables, warehouse
):
    earlier_run = {
        "table_name": "old",
        "rule": "r",
        "status": "PASS",
        "run_at": utc(2020, 1, 1),
    }

    def write_inputs(content):
        files = {
            "a.zip": build_zip([("x", content)]),
            "unlisted.zip": build_zip([]),
            "bad.zip": b"",
        }
        return tables(
            source_manifest=manifest("a.zip", "bad.zip"),
            bronze_files=make_landed_file_rows(files),
            dq_history=[earlier_run] * 2,
        )

    bronze_landing_run(spark, write_inputs("old"), warehouse)
    data_dir = write_inputs("newer")
    expected_pending = [("unlisted.zip",), ("bad.zip",)]
    assert_same_rows(
        landing_audit(spark, data_dir, warehouse)
        .filter("pending_archive")
        .select("nome"),
        expected_pending,
    )
    assert_same_rows(
        pending_archives(spark, data_dir, warehouse).select("nome"), expected_pending
    )

    assert collect_tuples(
        extraction_repair(spark, data_dir, warehouse).select("finding")
    ) == [("size_differs",)]
    ledger_df = stream_archive_expand(spark, data_dir, warehouse).select(
        "archive", "outcome"
    )
    assert_same_rows(
        ledger_df,
        [
            ("a.zip", "extracted"),
            ("unlisted.zip", "extracted"),
            ("bad.zip", "unreadable"),
        ],
    )

    state_silver_build(spark, data_dir, warehouse)
    with stopping_at(Location, "touch"):
        quality_log_append(spark, data_dir, warehouse)
    quality_log_append(spark, data_dir, warehouse)
    log_counts_df = (
        quality_log_append(spark, data_dir, warehouse).groupBy("table_name").count()
    )
    assert_same_rows(
        log_counts_df,
        [("old", 2), ("silver.indicador_uf", 2), ("silver.indicador_municipio", 4)],
    )


def test_failed_rebuild_keeps_published_table_readable_even_with_fresh_catalog(
    spark, tables, warehouse
):
    def rebuild(year):
        gold_municipal_features(
            spark,
            tables(municipal_results=[sheet_row(1, 3, year, "a", "50")]),
            warehouse,
        )

    for year in ("2021", "2022", "2023"):
        rebuild(year)
    with pytest.raises(Exception, match="2023.5"):
        rebuild("2023.5")
    with stopping_at(Location, "touch"):
        rebuild("2024")

    assert collect_tuples(spark.table(GOLD_TABLE).select("ano", "rate")) == [
        (2023, 50.0)
    ]
    spark.sql(f"DROP TABLE {GOLD_TABLE}")
    assert collect_tuples(warehouse.read(GOLD_TABLE).select("ano", "rate")) == [
        (2023, 50.0)
    ]
    assert collect_tuples(spark.sql(f"SHOW PARTITIONS {GOLD_TABLE}")) == [("ano=2023",)]

    with stopping_at(Location, "touch", after=True):
        rebuild("2025")
    with pytest.raises(Exception, match="2023.5"):
        rebuild("2023.5")
    assert collect_tuples(spark.table(GOLD_TABLE).select("ano")) == [(2025,)]
