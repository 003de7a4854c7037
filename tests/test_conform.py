"""Tests for column name cleanup, unions, type coercion, deduplication and counts on generic DataFrames."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablerefinery.errors import InputError
from tablerefinery.operators import conform, summary
from tablerefinery.operators.dedup import keep_first, keep_last
from tablerefinery.operators.quality import (
    count_rows_per_key,
    aggregate_key_metrics,
    key_quality,
)
from tests.support.brute_force import deduplicate_by_key
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import create_dataframe, utc


def test_column_names_are_trimmed_and_must_stay_distinct(spark):
    assert conform.trim_column_names(
        create_dataframe(spark, "`\xa0a.1 ` int, B int", [])
    ).columns == ["a.1", "B"]
    with pytest.raises(InputError, match="ano"):
        conform.trim_column_names(create_dataframe(spark, "ANO int, `ANO ` int", []))


def test_union_preserves_column_order_and_widens_types(spark):
    union_df = conform.union_by_name(
        [
            create_dataframe(spark, "`x.1` int, rate int, level int", [(1, 2, 3)]),
            create_dataframe(
                spark,
                "level string, new boolean, rate double, `x.1` bigint",
                [("-", True, 2.5, 4)],
            ),
        ]
    )
    assert (
        union_df.schema.simpleString()
        == "struct<x.1:bigint,rate:double,level:string,new:boolean,input_no:int>"
    )
    assert_same_rows(union_df, [(1, 2.0, "3", None, 1), (4, 2.5, "-", True, 2)])


def test_union_rejects_column_names_that_differ_only_in_case(spark):
    with pytest.raises(InputError, match="obs"):
        conform.union_by_name(
            [
                create_dataframe(spark, "obs int", []),
                create_dataframe(spark, "OBS int", []),
            ]
        )


def test_coercion_accepts_any_column_type_and_skips_missing_measures(spark):
    df = create_dataframe(
        spark,
        "ano double, code bigint, rate double",
        [(2023.0, 1100015, float("nan")), (None, None, 1.5)],
    )
    typed_df = conform.normalize_text(
        conform.coerce_integers(df, ["ano"]), ["code"], null_text="nan"
    )
    assert collect_tuples(conform.coerce_measures(typed_df, ["rate", "absent"])) == [
        (2023, "1100015", None),
        (None, "nan", 1.5),
    ]


def test_source_file_is_the_decoded_base_name(spark, tmp_path):
    pq.write_table(pa.table({"n": [1]}), tmp_path / "a b+c 100%.parquet")
    assert collect_tuples(
        conform.tag_source_file(spark.read.parquet(str(tmp_path)))
    ) == [(1, "a b+c 100%.parquet")]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["a", "", None]))
    ),
    st.integers(1, 5),
)
def test_deduplication_and_key_metrics_match_reference_under_any_partitioning(
    spark, keys, num_partitions
):
    numbered_rows = [(*key, position) for position, key in enumerate(keys)]
    df = create_dataframe(
        spark, "a int, b string, n int", reversed(numbered_rows)
    ).repartition(num_partitions)
    key = ["a", "b"]
    deduplicated_rows = deduplicate_by_key(numbered_rows, key=(0, 1))

    assert_same_rows(keep_first(df, key, ["n"]), deduplicated_rows)
    assert_same_rows(
        keep_last(df, key, ["n"]), deduplicate_by_key(numbered_rows[::-1], key=(0, 1))
    )
    null_count = sum(key_values.count(None) for key_values in keys)
    metrics_df = aggregate_key_metrics(count_rows_per_key(df, key), key)
    assert collect_tuples(metrics_df) == [
        (
            len(keys),
            len(deduplicated_rows),
            null_count,
            len(keys) - len(deduplicated_rows),
        )
    ]


def test_valid_key_passes_completeness_and_uniqueness_checks(spark):
    run_at = utc(2027, 1, 1)
    assert collect_tuples(
        key_quality(create_dataframe(spark, "a int", [(1,), (2,)]), ["a"], "t", run_at)
    ) == [
        ("t", "completude_chaves", "PASS", 2, 0, run_at),
        ("t", "unicidade_chave", "PASS", 2, 0, run_at),
    ]


def test_summaries_keep_or_drop_the_null_group_and_sort_it_first(spark):
    df = create_dataframe(
        spark, "ano int, n int", [(2024, 3), (None, 2), (2023, 1), (2024, 0)]
    ).repartition(3)
    counts_df = summary.group_count(df, "ano", keep_null=True)
    assert collect_tuples(summary.sort_by_key(counts_df, "ano")) == [
        (None, 1),
        (2023, 1),
        (2024, 2),
    ]
    assert [
        collect_tuples(summary.distinct_count(df, "ano", keep_null))
        for keep_null in (True, False)
    ] == [[(3,)], [(2,)]]
    assert collect_tuples(summary.preview(df, ["n"], 2)) == [(2024, 0), (2023, 1)]
