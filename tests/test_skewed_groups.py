"""Tests that operators which split skewed groups produce exact results and balanced tasks."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lag,
    lead,
    levenshtein,
    lit,
    rank,
    repeat,
    spark_partition_id,
)

from tablerefinery.operators import joins
from tablerefinery.operators.dedup import keep_first, keep_first_sorted
from tablerefinery.operators.fuzzy import join_within_one_edit
from tablerefinery.operators.ordered import (
    SLICE_COLUMN,
    cumulative_sum,
    assign_ordered_slices,
    compute_rank_counts,
    with_lag_and_lead,
)
from tablerefinery.operators.raking import rake
from tablerefinery.operators.trimming import find_outliers
from tablerefinery.session import HOT_KEY_ROWS
from tests.support import brute_force
from tests.support.compare import assert_same_rows, physical_plan, collect_tuples
from tests.support.shuffles import count_shuffled_rows
from tests.support.tables import create_dataframe

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark, as_if_large):
    """Return a DataFrame where two thirds of the rows have a null key and most of those share one score."""
    spark.conf.set(HOT_KEY_ROWS.key, 100)
    return spark.range(ROW_COUNT, numPartitions=3).selectExpr(
        "if(id % 3 = 0, id % 50, NULL) AS team",
        "double(if(id % 4 = 0, id % 37, 20)) AS score",
        "id",
    )


def test_deduplication_applies_window_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = physical_plan(keep_first(skewed, ["team"], ["id"])).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    ("code", "position", "most_shuffled"),
    [
        pytest.param("nullif(id % 5000, 7)", "-id", ROW_COUNT, id="few repeats"),
        pytest.param(
            "nvl2(team, id, NULL)",
            "nullif(id, 8)",
            ROW_COUNT / 3 + 10,
            id="hot null key",
        ),
        pytest.param(
            "nvl2(team, id, 0)", "0", ROW_COUNT / 3 + 10, id="hot exact copies"
        ),
        pytest.param("id DIV 50", "id", 2 * ROW_COUNT / 50, id="many repeats"),
    ],
)
def test_keep_first_sorted_shuffles_rows_at_most_once_and_prunes_duplicates(
    skewed, code, position, most_shuffled
):
    df = skewed.selectExpr(f"{code} AS code", f"{position} AS position")
    deduped_df = keep_first_sorted(df, ["code"], ["position"]).orderBy("code")

    assert 0 < count_shuffled_rows(deduped_df) <= most_shuffled
    assert collect_tuples(deduped_df) == collect_tuples(
        keep_first(df, ["code"], ["position"]).orderBy("code")
    )


def test_keep_first_sorted_handles_empty_input(skewed):
    assert keep_first_sorted(skewed.filter("id < 0"), ["team"], ["id"]).isEmpty()


def test_only_hot_key_is_sliced_and_slices_are_balanced_despite_ties(skewed):
    slice_sizes = Counter(
        collect_tuples(
            assign_ordered_slices(skewed, ["team"], ["score", "id"]).select(
                SLICE_COLUMN
            )
        )
    )
    assert slice_sizes.pop((None,)) == ROW_COUNT / 3
    assert len(slice_sizes) == 4 and max(slice_sizes.values()) < ROW_COUNT / 4


def test_cumulative_sum_matches_native_window(skewed):
    team_window = Window.partitionBy("team")
    expected_df = skewed.select(
        "*",
        F.sum("id").over(team_window.orderBy("score", "id")),
        F.sum("id").over(team_window),
    )
    assert_same_rows(
        cumulative_sum(skewed, ["team"], ["score", "id"], "id"), expected_df
    )


def test_rank_counts_match_native_window(skewed):
    team_window = Window.partitionBy("team")
    tie_window = Window.partitionBy("team", "score")
    count_below = rank().over(team_window.orderBy("score")) - 1
    expected_df = skewed.select(
        "team",
        "score",
        count("*").over(tie_window),
        count_below,
        count("*").over(team_window),
    ).distinct()
    skewed.sparkSession.conf.set(HOT_KEY_ROWS.key, 25)
    assert_same_rows(compute_rank_counts(skewed, ["team"], "score"), expected_df)


def test_lag_and_lead_match_native_window(skewed):
    order_cols = ["score", "id"]
    team_window = Window.partitionBy("team").orderBy(*order_cols)
    lag_lead_df = with_lag_and_lead(
        assign_ordered_slices(skewed, ["team"], order_cols),
        ["team"],
        order_cols,
        ["id"],
    )
    expected_df = skewed.select(
        "id", lag("id").over(team_window), lead("id").over(team_window)
    )
    assert_same_rows(
        lag_lead_df.selectExpr("id", "previous.id AS before", "following.id AS after"),
        expected_df,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(skewed, how):
    counts_df = skewed.groupBy("team").count().filter("team IS NULL OR team < 25")
    joined_df = joins.salted_join(skewed, counts_df, ["team"], how)

    assert_same_rows(joined_df, joins.null_safe_join(skewed, counts_df, ["team"], how))
    assert (
        max(Counter(collect_tuples(joined_df.select(spark_partition_id()))).values())
        < ROW_COUNT / 2
    )


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark):
    assert joins.choose_join_strategy(spark.range(1000)) is not joins.salted_join
    wide_rows_df = spark.range(20).withColumn("remark", repeat(lit("x"), 1_000_000))
    assert joins.choose_join_strategy(wide_rows_df) is joins.salted_join


@pytest.mark.parametrize("wanted", [[], [None], ["it's", "${a}", None]])
@pytest.mark.parametrize("most_listed", [0, 10])
def test_where_in_returns_same_rows_for_in_list_and_join(
    spark, monkeypatch, wanted, most_listed
):
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", most_listed)
    df = create_dataframe(spark, "v string", zip(["it's", "${a}", "other", None] * 2))
    assert_same_rows(
        joins.where_in(df, "v", create_dataframe(spark, "v string", zip(wanted * 3))),
        zip(wanted * 2),
    )


def test_fuzzy_join_finds_all_pairs_within_one_edit(spark):
    short_names = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé", repeat=length)
    ]
    base = "santo antonio do rio"
    typos = {
        base[:pos] + inserted + base[pos + num_deleted :]
        for pos in range(len(base) + 1)
        for inserted in ("", "𝒳")
        for num_deleted in (0, 1)
    }
    names = sorted({*short_names, *typos, "z" * 2500, "z" * 1200 + "y" + "z" * 1300})
    left_df = create_dataframe(
        spark,
        "state int, a string",
        [(1, name) for name in names] + [(None, "a"), (2, "a")],
    )
    right_df = create_dataframe(
        spark, "state int, b string", [(1, name) for name in names] + [(None, "a")]
    )

    expected_df = (
        left_df.join(right_df, "state")
        .withColumn("distance", levenshtein("a", "b", 1))
        .filter("distance >= 0")
    )
    assert_same_rows(
        join_within_one_edit(left_df, right_df, ["state"], "a", "b"), expected_df
    )


def make_trimming_rows():
    rng = Random(1)
    rows = [("cascade", rng.gauss(50, 5)) for _ in range(60)] + [
        ("cascade", 10.0**power) for power in range(2, 9)
    ]
    rows += [(None, rng.gauss(0, 1)) for _ in range(200)] + [
        (None, -40.0),
        (None, -40.0),
        (None, 35.0),
    ]
    return rows + [("equal", 55.3)] * 40 + [("single", 1e9)]


def test_trimming_iterates_until_no_outliers_remain(spark):
    expected = brute_force.find_trimmed_outliers(
        make_trimming_rows(), group=(0,), value=1
    )
    assert max(row[2] for row in expected) >= 7
    assert_same_rows(
        find_outliers(
            create_dataframe(spark, "g string, v double", make_trimming_rows()),
            ["g"],
            "v",
        ),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_raking_factors_match_reference_without_broadcast_joins(spark):
    rng = Random(2)
    cell_keys = product([2024], [1, 2], "abc", "xy")
    cells = [
        (*key, rng.randint(1, 30), rng.uniform(1, 30))
        for key in cell_keys
        if rng.random() < 0.8
    ]
    df = create_dataframe(
        spark,
        "ano int, uf int, code string, network string, enrolled int, weight double",
        cells,
    )
    raked_df = rake(
        df, ["ano", "code"], ["ano", "uf", "network"], "weight", "enrolled", sweeps=2
    )
    assert_same_rows(raked_df, brute_force.compute_raking_factors(cells, sweeps=2))
