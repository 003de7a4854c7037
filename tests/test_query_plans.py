"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from tablerefinery.plans.gold.features import gold_rows
from tablerefinery.plans.landing.audit import landing_audit
from tablerefinery.plans.landing.extraction import iter_archive_groups
from tablerefinery.plans.quality.keys import quality_report
from tablerefinery.plans.silver.results import silver_keep_first, silver_preview
from tablerefinery.plans.workbooks.families import (
    MUNICIPAL_WORKBOOKS,
    stage_family,
    union_family,
)
from tablerefinery.plans.workbooks.steps import united_workbooks
from tablerefinery.sinks.staging import staging
from tablerefinery.sources.bronze import BronzeTables
from tablerefinery.sources.files import BYTES_PER_TASK, repartition_files
from tests.support.compare import physical_plan
from tests.support.tables import append_raw_file, make_landed_file_rows, manifest

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df, "formatted"))
    return {field.split(":")[0] for schema in schemas for field in schema.split(",")}


def test_landing_audit_does_not_scan_file_content(spark, sample_dir):
    assert get_scanned_columns(landing_audit(spark, sample_dir)) == {
        "entry_no",
        "nome",
        "url",
        "size_bytes",
        "folder",
    }


def test_key_check_scans_only_key_columns(spark, sample_dir):
    assert get_scanned_columns(quality_report(spark, sample_dir)) == {
        "ano",
        "co_municipio",
        "no_tp_rede",
    }


def test_pending_archive_filter_is_pushed_down(spark, sample_dir):
    bronze = BronzeTables(spark, sample_dir)
    (group_df,) = iter_archive_groups(bronze, bronze.pending_archives())
    plan = physical_plan(group_df, "formatted")
    assert re.search(r"PushedFilters: .*In\(nome", plan) and "Join" not in plan


@pytest.fixture
def many_files(spark, tmp_path, as_if_large):
    """Return a bronze layer with too many manifest workbooks and archives for an IN list, and as many unlisted."""
    names = [
        f"resultados_municipios_{i}.{extension}"
        for i in range(21_000)
        for extension in ("xlsx", "zip")
    ]
    for partition in range(spark.sparkContext.defaultParallelism):
        files = make_landed_file_rows(
            dict.fromkeys(
                names[partition :: spark.sparkContext.defaultParallelism], b""
            )
        )
        append_raw_file(
            tmp_path, "bronze_files", [file | {"size_bytes": 100_000} for file in files]
        )
    append_raw_file(tmp_path, "source_manifest", manifest(*names[:21_000]))
    return BronzeTables(spark, str(tmp_path))


def assert_content_not_shuffled_or_needlessly_scanned(files_df):
    assert not re.search(
        r"Join|Exchange|hash\w*\([^)]*content", physical_plan(files_df)
    )
    assert "content" not in get_scanned_columns(files_df.selectExpr("sum(size_bytes)"))


def test_filtering_by_large_manifest_does_not_shuffle_content(many_files):
    listed_df = many_files.listed("*.xlsx")
    selected_df = many_files.files_among(listed_df, "*.xlsx")

    assert_content_not_shuffled_or_needlessly_scanned(selected_df)
    assert (
        selected_df.select("nome").join(listed_df, "nome").count()
        == 10_500
        <= selected_df.count()
        < 11_500
    )


def test_large_archive_set_is_batched_without_joins(many_files):
    groups = list(iter_archive_groups(many_files, many_files.landed_archives()))

    assert [group_df.count() for group_df in groups] == [10_000, 10_000, 1000]
    assert_content_not_shuffled_or_needlessly_scanned(groups[0])


def test_workbook_key_check_scans_only_key_columns(spark, sample_dir):
    with staging(spark) as stage:
        staged = stage_family(
            BronzeTables(spark, sample_dir), MUNICIPAL_WORKBOOKS, stage
        )
        df = union_family(staged, MUNICIPAL_WORKBOOKS).rows
        plan = physical_plan(df.select(*MUNICIPAL_WORKBOOKS.spec.key), "formatted")
    assert (
        "declared:struct<ano:string,co_municipio:string,no_tp_rede:string>" in plan
        and "cells" not in plan
    )


def test_repartition_files_shuffles_only_when_input_is_too_small_to_use_all_cores(
    spark, tmp_path
):
    for i in range(2 * spark.sparkContext.defaultParallelism):
        (file,) = make_landed_file_rows({f"{i}.zip": b""})
        append_raw_file(
            tmp_path, "bronze_files", [file | {"size_bytes": BYTES_PER_TASK}]
        )
    files_df = BronzeTables(spark, str(tmp_path)).files

    assert "Exchange" not in physical_plan(repartition_files(files_df))
    assert "Exchange" in physical_plan(
        repartition_files(files_df.filter("nome IN ('1.zip', '2.zip')"))
    )


def test_silver_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = physical_plan(silver_keep_first(spark, sample_dir))
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_silver_preview_uses_top_k(spark, sample_dir):
    assert "TakeOrderedAndProject" in physical_plan(silver_preview(spark, sample_dir))


@pytest.mark.parametrize("job", [silver_keep_first, gold_rows, united_workbooks])
def test_type_casting_codegen_stays_within_jit_limit(spark, sample_dir, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", physical_plan(job(spark, sample_dir), "codegen")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert 0 < max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES
