"""Tests that compare scalar column functions with their pure-Python equivalents."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from tablerefinery.functions import names, numbers, text
from tests.support import brute_force
from tests.support.compare import collect_tuples
from tests.support.tables import create_dataframe

# Synthetic test data; many values are intentionally malformed.
EDGE_CASE_STRINGS = [
    "2023",
    "2023.0",
    " 7 ",
    "1e3",
    "2.023e3",
    "20230e-1",
    "7.",
    ".5",
    "-0",
    "+12",
    "0e999",
    "\v7\f",
    "2023.5",
    "9007199254740993",
    "9007199254740993.0",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "0" * 40 + "1",
    "1." + "0" * 60,
    "1." + "0" * 60 + "1",
    "0." + "9" * 30,
    "1e-400",
    "1e400",
    "9" * 25_000 + "x",
    "inf",
    "-INFINITY",
    "infinit",
    "",
    ".",
    "e5",
    "-",
    ">80",
    "80%",
    "55,3",
    "NaN",
    "1d",
    "2f",
    "0x1p3",
    "1_000",
    "7\xa0",
    "7\x85",
    "\x1c7",
    "٧",
    None,
]


def evaluate_expressions(spark, values, *columns):
    return collect_tuples(
        create_dataframe(spark, "v string", [(value,) for value in values]).select(
            *columns
        )
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@example(EDGE_CASE_STRINGS)
@given(st.lists(st.text("0019.eE+- ", max_size=6), min_size=100, max_size=200))
def test_number_parsing_matches_python(spark, values):
    parse_exprs = (
        numbers.to_number("v"),
        numbers.to_integer("v"),
        numbers.is_invalid_integer("v"),
    )
    for value, actual in zip(values, evaluate_expressions(spark, values, *parse_exprs)):
        number = brute_force.number(value)
        integer = brute_force.integer(value)
        assert actual == (
            number,
            integer,
            number is not None and integer is None,
        ), value


@pytest.mark.parametrize("value", ["2023.5", "inf", "9223372036854775808"])
def test_to_integer_or_fail_raises_on_non_int64_number(spark, value):
    with pytest.raises(SparkRuntimeException, match="Not a 64-bit integer"):
        create_dataframe(spark, "v string", [(value,)]).select(
            numbers.to_integer_or_fail("v")
        ).collect()


def test_to_finite_number_returns_null_for_infinities(spark):
    assert evaluate_expressions(
        spark, ["1", "inf", "-1e400", "x"], numbers.to_finite_number("v")
    ) == [(1.0,), *[(None,)] * 3]


def test_stripping_matches_python_for_every_character(spark):
    values = [
        f"{character}a{character}b{character}"
        for character in map(chr, range(1, 0x3100))
    ]
    assert evaluate_expressions(spark, values, text.stripped("v")) == [
        (value.strip(),) for value in values
    ]


def test_only_stripped_or_null_converts_blank_text_to_null(spark):
    actual = evaluate_expressions(
        spark, [" \t", None, "0012"], text.stripped("v"), text.stripped_or_null("v")
    )
    assert actual == [("", None), (None, None), ("0012", "0012")]


def test_normalize_text_ignores_case_accents_and_unicode_form(spark):
    values = [
        " SÃO JOSÉ",
        "Sa\N{COMBINING TILDE}o Jose\N{COMBINING ACUTE ACCENT}",
        None,
    ]
    assert evaluate_expressions(spark, values, text.normalize_text("v")) == [
        ("sao jose",),
        ("sao jose",),
        (None,),
    ]


def test_matches_pattern_treats_only_asterisk_as_wildcard(spark):
    values = [
        "a_.xlsx",
        "a_b\n (1).xlsx",
        "aXb.xlsx",
        "a_b.XLSX",
        "a_bxxlsx",
        "~$a_b.xlsx",
        "a_b.xlsx\n",
    ]
    assert (
        evaluate_expressions(spark, values, names.matches_pattern("v", "a_*.xlsx"))
        == [(True,)] * 2 + [(False,)] * 5
    )


def test_is_unsafe_path_detects_absolute_paths_and_traversal(spark):
    values = ["/a", "../a", "a/../b", "a/..", "a..b", "a/..b/c", "./a"]
    assert (
        evaluate_expressions(spark, values, names.is_unsafe_path("v"))
        == [(True,)] * 4 + [(False,)] * 3
    )


def test_text_literal_round_trips_special_characters(spark):
    special_text = "it's \\n ${spark.app.name} \n`é%_"
    assert evaluate_expressions(
        spark, [""], expr(names.text_literal(special_text))
    ) == [(special_text,)]
