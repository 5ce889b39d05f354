"""Tests comparing DataFrame operators with window functions, brute-force results and hand-computed rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lorehouse.operators import (
    calendars,
    constants,
    joins,
    merge,
    ordering,
    reshape,
    slices,
)
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    evaluate_expression,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: about half the rows share a team and a third share a score, with nulls in both."""
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["hot"] * 3 + [None, "é", f"g{n}"]),
            rng.choice([5, None, rng.randrange(40)]),
        )
        for n in range(400)
    ]
    return make_df(spark, rows, "id bigint, team string, points bigint").repartition(3)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_match_window_function(skewed, any_task_size, by):
    sort_orders = {
        "first": ["points", "id"],
        "last": [*ordering.nulls_last("points"), "id"],
    }
    window = Window.partitionBy(*by)
    expected_df = skewed.select(
        "id",
        F.row_number().over(window.orderBy("points", "id")),
        F.row_number().over(window.orderBy(F.asc_nulls_last("points"), "id")),
        F.count("*").over(window),
    )
    assert collect_sorted_rows(
        ordering.with_row_numbers(skewed, sort_orders, by, size="size"),
        "id",
        *sort_orders,
        "size",
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("following", [False, True])
def test_adjacent_values_match_lag_and_lead(skewed, any_task_size, following):
    offset_fn = F.lead if following else F.lag
    expected_df = skewed.withColumn(
        "other", offset_fn("points").over(Window.partitionBy("team").orderBy("id"))
    )
    assert collect_sorted_rows(
        ordering.with_adjacent_value(
            skewed, "other", "points", ["id"], ["team"], following
        )
    ) == collect_sorted_rows(expected_df)


def test_percent_ranks_match_window_function(skewed, any_task_size):
    scored_df = skewed.dropna(subset="points")
    expected_df = scored_df.withColumn(
        "rank", F.percent_rank().over(Window.orderBy("points"))
    )
    assert collect_sorted_rows(
        ordering.with_percent_ranks(scored_df, {"rank": "points"})
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        ordering.with_percent_ranks(
            scored_df.orderBy("id").limit(1), {"rank": "points"}
        ),
        "rank",
    ) == [(0.0,)]


def test_ordered_string_agg_matches_per_group_sort(skewed, any_task_size):
    named_df = skewed.withColumn(
        "name", F.when(F.col("id") % 9 > 0, F.format_string("n%d", F.col("id") % 50))
    )
    names_by_team = defaultdict(list)
    for team, *_, name in collect_sorted_rows(named_df, "team", "points", "id", "name"):
        names_by_team[team].append(name)
    expected = {
        (team, len(names), ", ".join(filter(None, names)) or None)
        for team, names in names_by_team.items()
    }
    actual = collect_sorted_rows(
        ordering.ordered_string_agg(
            named_df, "team", "name", name="names", size="size", order=["points", "id"]
        )
    )
    assert len(actual) == len(expected)
    assert set(actual) == expected


@pytest.mark.parametrize("any_task_size", [20], indirect=True)
def test_only_large_groups_are_split_and_slice_ids_follow_sort_order(
    skewed, any_task_size
):
    small_groups_df, large_groups_df = slices.split_large_groups(
        skewed, ["team"], {"slice": ["id"]}
    )
    assert collect_sorted_rows(
        small_groups_df.groupBy("team").count().select("count").distinct()
    ) == [(1,)]
    assert collect_sorted_rows(large_groups_df.select("team").distinct()) == [
        (None,),
        ("hot",),
        ("é",),
    ]
    slice_ids = [
        slice_id
        for _, slice_id in collect_sorted_rows(
            large_groups_df.filter("team = 'hot'"), "id", "slice"
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) <= any_task_size


def test_row_numbering_distributes_hot_key_across_partitions(spark):
    df = spark.range(1_600_000).select(
        "id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("team")
    )
    numbered_df = ordering.with_row_numbers(
        df, {"number": ["id"]}, by=["team"]
    ).withColumn("task", F.spark_partition_id())
    hot_key_stats_df = numbered_df.filter("team = 0").agg(
        F.countDistinct("task"), F.every(F.col("number") == F.col("id") / 2 + 1)
    )
    num_partitions, all_correct = hot_key_stats_df.first()
    assert all_correct
    assert num_partitions > 2


def test_many_to_many_joins_match_brute_force(spark, any_task_size):
    rng = random.Random(2)
    teams = sorted(
        {(rng.randrange(20), rng.choice([0, rng.randrange(9)])) for _ in range(90)}
    )
    members = sorted(
        {
            (rng.randrange(9), rng.choice([-1, 63, 64, 2**40, rng.randrange(200)]))
            for _ in range(150)
        }
    )
    expected = sorted(
        (film, team, member)
        for team, film in teams
        for member_film, member in members
        if film == member_film
    )
    members_by_team = defaultdict(set)
    for _, team, member in expected:
        members_by_team[team].add(member)

    left_df = make_df(spark, teams, "team int, film int")
    right_df = make_df(spark, members, "film int, member bigint")
    assert (
        collect_sorted_rows(
            joins.materialize_and_join(left_df, right_df, "film"),
            "film",
            "team",
            "member",
        )
        == expected
    )
    counts_df = joins.count_distinct_members(left_df, right_df, "film", "member", "met")
    assert collect_sorted_rows(counts_df) == sorted(
        (team, len(team_members)) for team, team_members in members_by_team.items()
    )


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(20_000, 50), (50, 20_000), (1000, 1000)]
)
def test_join_distributes_hot_key_across_partitions(spark, left_rows, right_rows):
    left_df = spark.range(left_rows).select(
        F.lit(0).alias("film"), F.col("id").alias("person")
    )
    right_df = spark.range(right_rows).select(
        F.lit(0).alias("film"), F.col("id").alias("ship")
    )
    joined_df = joins.materialize_and_join(left_df, right_df, "film").withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [
        count for _, count in collect_sorted_rows(joined_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == left_rows * right_rows
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_row_numbering_uses_multiple_partitions_after_exploding_small_input(spark):
    exploded_df = spark.range(1).select(
        F.explode(F.sequence(F.lit(1), F.lit(400_000))).alias("value")
    )
    numbered_df = ordering.with_row_numbers(
        exploded_df, {"place": ["value"]}
    ).withColumn("task", F.spark_partition_id())
    assert numbered_df.agg(
        F.every(F.col("place") == F.col("value")), F.countDistinct("task") > 2
    ).first() == (True, True)


def test_join_to_aggregated_dimension_uses_aqe_skew_join(spark):
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    }.items():
        session.conf.set(key, value)
    facts_df = session.range(0, 60_000, 1, 6).withColumn(
        "key", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    )
    joined_df = joins.join_dimension(facts_df, facts_df.groupBy("key").count(), "key")
    assert Counter(joined_df.toArrow()["count"].to_pylist()) == {
        54_001: 54_001,
        1: 5_999,
    }
    assert "skew=true" in get_physical_plan(joined_df)


def test_deduplicate_keeps_whole_rows_and_reduces_before_shuffle(spark):
    rows = [("a", 1, "x"), ("a", 2, None), ("a", 2, None), (None, 1, "y")]
    df = make_df(spark, rows, "key string, at int, note string")
    deduplicated_df = merge.deduplicate(df, ["key"], [F.desc("at")])
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)
    assert (
        collect_sorted_rows(deduplicated_df)
        == collect_sorted_rows(merge.deduplicate(deduplicated_df, ["key"], ["at"]))
        == [(None, 1, "y"), ("a", 2, None)]
    )


def test_upsert_updates_inserts_and_retains_rows(spark):
    target_df = make_df(
        spark,
        [(1, "a", "t"), (2, "b", "t"), (3, None, "t")],
        "id int, name string, old string",
    )
    source_df = make_df(
        spark,
        [(2, None, None), (3, None, None), (4, "d", "s")],
        "id int, name string, `a.b` string",
    )
    assert collect_sorted_rows(merge.upsert(target_df, source_df, "id")) == [
        (1, "a", "t", None, "kept"),
        (2, None, "t", None, "updated"),
        (3, None, "t", None, "unchanged"),
        (4, "d", None, "s", "inserted"),
    ]


def test_union_matches_columns_by_name_and_applies_overrides(spark):
    tables = {
        "a": make_df(spark, [(1, "x"), (9, "z")], "id int, name string"),
        "b": make_df(spark, [("red", "2")], "colour string, ID string"),
    }
    union_df = reshape.union_tables(
        tables, exclude=["NAME"], types={"Id": "bigint"}, where="id < 9"
    )
    assert union_df.dtypes == [
        ("source_relation", "string"),
        ("id", "bigint"),
        ("colour", "string"),
    ]
    assert collect_sorted_rows(union_df) == [("a", 1, None), ("b", 2, "red")]
    with pytest.raises(ValueError, match="not both"):
        reshape.union_tables(tables, include=["id"], exclude=["name"])


def test_pivot_and_unpivot(spark):
    shirts = [
        ("S", "dark red", 3, True),
        ("S", "dark red", 4, None),
        ("M", None, 5, False),
    ]
    df = make_df(spark, shirts, "size string, colour string, price int, new boolean")
    max_price_df = reshape.pivot(
        df,
        ["size"],
        "colour",
        ["dark red", "blue"],
        F.max,
        then=F.col("price"),
        prefix="top_",
    )
    assert max_price_df.columns == ["size", "top_dark_red", "top_blue"]
    assert collect_sorted_rows(max_price_df) == [("M", 0, 0), ("S", 4, 0)]
    unpivoted_df = reshape.unpivot(
        df.filter("size = 'M'"), keep=["size"], remove=["PRICE"]
    )
    assert collect_sorted_rows(unpivoted_df) == [
        ("M", "colour", None),
        ("M", "new", "false"),
    ]
    with pytest.raises(ValueError, match="same column name"):
        reshape.pivot(df, ["size"], "colour", ["a b", "a-b"])


@pytest.mark.parametrize(
    ("step", "end", "starts"),
    [
        ("hour", datetime(2024, 1, 31, 2), ["01-31 00", "01-31 01"]),
        ("day", datetime(2024, 2, 2, 1), ["01-31 00", "02-01 00", "02-02 00"]),
        ("week", datetime(2024, 2, 14), ["01-31 00", "02-07 00"]),
        ("month", datetime(2024, 4, 30), ["01-31 00", "02-29 00", "03-31 00"]),
    ],
)
def test_calendar_periods_are_start_inclusive_and_end_exclusive(
    spark, step, end, starts
):
    calendar = calendars.Calendar(datetime(2024, 1, 31), end, step)
    period_numbers, actual_starts = zip(
        *collect_sorted_rows(calendar.periods(spark)), strict=True
    )
    assert [f"{start:%m-%d %H}" for start in actual_starts] == starts
    timestamps = [ts.replace(tzinfo=UTC) for ts in (*actual_starts, end)]
    assert evaluate_expression(spark, calendar.period_of, timestamps, "timestamp") == [
        *period_numbers,
        None,
    ]


def test_number_series_and_bounded_collect_helpers(spark):
    series_df = calendars.number_series(spark, 3)
    assert [row[0] for row in constants.collect_bounded(series_df)] == [1, 2, 3]
    assert constants.collect_scalar(series_df.filter("false"), default=7) == 7
    with pytest.raises(ValueError, match="more than 2 rows"):
        constants.to_array_literal(series_df, most_rows=2)
    with pytest.raises(ValueError, match="positive"):
        calendars.number_series(spark, 0)
