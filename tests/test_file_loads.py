"""Tests for ingesting zipped CSV files and JSON files."""

import json

import pytest

from tablerefinery.plans.silver import context, pupils
from tablerefinery.sources.archives import read_archive_line_blocks
from tablerefinery.sources.delimited import parse_line_blocks
from tablerefinery.sources.json_arrays import read_json_arrays
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.files import build_zip
from tests.support.tables import create_dataframe, read_snapshot


def test_microdata_lines_are_loaded_or_quarantined(spark, data_dir, warehouse):
    accepted, rejected = brute_force.microdata_rows(data_dir)
    assert_same_rows(
        pupils.microdata_archive_load(spark, data_dir, warehouse), accepted
    )
    assert_same_rows(warehouse.read(pupils.MICRODATA_QUARANTINE), rejected)

    files = {
        name: content
        for name, content in brute_force.read_landed_files(data_dir).items()
        if "microdados_" in name
    }
    unreadable = [
        (name,)
        for name, content in files.items()
        if brute_force.read_archive_members(content) is None
    ]
    assert_same_rows(
        read_snapshot(warehouse, pupils.UNREADABLE_MICRODATA).select("nome"), unreadable
    )


def test_line_numbers_are_continuous_across_blocks(spark):
    lines = [
        "" if line_no % 7 == 0 else f"é{line_no};{line_no}" for line_no in range(2, 200)
    ]
    csv_bytes = "\r\n".join(["NAME;N", *lines]).encode("latin-1")
    files_df = create_dataframe(
        spark,
        "nome string, content binary",
        [("a.zip", build_zip([("m.csv", csv_bytes)]))],
    )
    blocks_df = read_archive_line_blocks(files_df, ".csv", block_bytes=29)

    assert blocks_df.count() > 20
    parsed_df = parse_line_blocks(blocks_df, ["n", "absent", "name"]).select(
        "line_no", "n", "absent", "name"
    )
    assert_same_rows(
        parsed_df,
        [
            (line_no, str(line_no), None, f"é{line_no}")
            for line_no in range(2, 200)
            if line_no % 7
        ],
    )


def test_statistics_are_loaded_and_invalid_files_reported(spark, data_dir, warehouse):
    expected_rows, invalid_files = brute_force.figure_rows(data_dir)
    assert_same_rows(context.stats_json_load(spark, data_dir, warehouse), expected_rows)
    assert_same_rows(
        read_snapshot(warehouse, context.INVALID_FIGURE_FILES).select("nome"),
        zip(invalid_files),
    )


def test_large_json_array_is_split_only_at_element_boundaries(spark):
    values = [f'{index}}},{{"\\' + "x" * 2000 for index in range(3000)]
    nested_object = json.loads('{"a":' * 12 + "[]" + "}" * 12)
    payload = json.dumps(
        [{"inner": [nested_object, {}], "v": value} for value in values], indent=1
    ).encode()
    files_df = create_dataframe(
        spark,
        "nome string, content binary",
        [("whole", payload), ("cut off", payload[:-1])],
    )

    elements_df, invalid_files_df = read_json_arrays(
        files_df, "v string", piece_size=70
    )

    assert_same_rows(
        elements_df.select("nome", "element_no", "element.v"),
        [("whole", *indexed_value) for indexed_value in enumerate(values)],
    )
    non_empty_partitions = (
        elements_df.selectExpr("spark_partition_id()").distinct().count()
    )
    assert non_empty_partitions == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert collect_tuples(invalid_files_df.select("nome")) == [("cut off",)]


@pytest.mark.parametrize("piece_size", [1, 100])
def test_json_file_must_be_a_single_well_formed_array_of_objects(spark, piece_size):
    valid = [
        b'[{"v":"1"}]',
        b'\xef\xbb\xbf [\n{"v":"1","other":[1]}\n]\n',
        b'[{"v":1}]',
    ]
    # Synthetic payloads that are deliberately malformed.
    invalid = [
        b"",
        b"null",
        b'{"v":"1"}',
        b'[{"v":"1"},',
        b'[{"v":"1"},]',
        b'[{"v":"1"}] x',
        b'[{"v":"1"}][]',
    ]
    invalid += [
        b'[{"v":"1"}],[]',
        b'[{"v":"1"}]]}',
        b'[{"v":"1"},null]',
        b'[{"v":"1"},3]',
        b"[{'v':'1'}]",
    ]
    invalid += [
        b'[{"v":"\xe9"}]',
        b'[{"v":"1"},{"v":NaN}]',
        b'[{"v":"1"}{"v":"2"}]',
        b'[{"v":"1"},[{"v":"2"}]]',
    ]
    invalid += [
        b'[{},{"v":"1"}]],"closed":true} junk',
        b'[{"v":"1"}],"elements":[]',
        b"[,{}]",
        b"[{},,{}]",
        b"[{}}",
    ]
    files_df = create_dataframe(
        spark,
        "nome string, content binary",
        [(repr(payload), payload) for payload in [*valid, *invalid, b"[]"]],
    )

    elements_df, invalid_files_df = read_json_arrays(files_df, "v string", piece_size)

    assert_same_rows(
        invalid_files_df.select("nome"), [(repr(payload),) for payload in invalid]
    )
    assert_same_rows(
        elements_df.select("nome", "element_no", "element.v"),
        [(repr(payload), 0, "1") for payload in valid],
    )


def test_large_file_with_missing_quote_is_rejected_early(spark):
    # Deliberately missing a closing quote: from the second element on, every bracket appears to be inside a string.
    payload = b'[{"v":"1"},{"v":"2},' + b'{"v":"3"},' * 1_000_000 + b"{}]"
    files_df = create_dataframe(
        spark, "nome string, content binary", [("large", payload)]
    )

    elements_df, invalid_files_df = read_json_arrays(
        files_df, "v string", max_element_bytes=1000
    )

    assert (
        elements_df.isEmpty()
        and "has not ended after 1000 bytes" in invalid_files_df.first().error
    )
