import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfmart.operators.ordering import (
    add_surrogate_keys,
    add_row_number,
    add_lag_columns,
    rank_descending,
    top_n,
)
from tests.comparing import to_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_sequential_regardless_of_partitioning(spark, partitions):
    df = spark.range(3000).selectExpr("xxhash64(id) AS id").repartition(partitions)
    keyed_rows = to_sorted_rows(add_surrogate_keys(df, "sk", ["id"], after=2**40))
    assert [sk for _, sk in keyed_rows] == list(range(2**40 + 1, 2**40 + 3001))


def test_surrogate_keys_continue_from_max_key_and_skip_excluded_rows(spark):
    df = spark.sql(
        "VALUES ('a', 7L, true), ('b', NULL, true), ('c', NULL, false), ('d', NULL, NULL),"
        " ('e', 2L, true), ('f', NULL, true) AS t(name, sk, wanted)"
    )
    keyed_df = add_surrogate_keys(df, "sk", ["name"], after=3, where=F.col("wanted"))
    assert [sk for _, sk in to_sorted_rows(keyed_df, "name", "sk")] == [
        7,
        8,
        None,
        None,
        2,
        9,
    ]


def test_surrogate_key_column_is_added_to_empty_input(spark):
    assert add_surrogate_keys(spark.range(0), "sk", ["id"]).dtypes == [
        ("id", "bigint"),
        ("sk", "bigint"),
    ]


@pytest.mark.parametrize("size", [0, 5, 4000])
def test_lag_columns_match_window_lag_across_range_partitions(spark, size):
    events_df = spark.range(size).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN id % 90 ELSE 45 END AS key",
        "nullif(pmod(hash(id), 4), 0) AS at",
        "nullif(pmod(hash(id, 1), 6), 0) AS value",
    )
    window = Window.partitionBy("key").orderBy("at", "id")
    expected_df = events_df.withColumn("prev_value", F.lag("value").over(window))
    assert to_sorted_rows(
        add_lag_columns(events_df, "key", ["at", "id"], ["value"])
    ) == to_sorted_rows(expected_df)


def test_distributed_rank_matches_window_rank(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "if(id % 10 = 0, 'few', 'many') AS kind",
        "nullif(hash(id) % 400, 0) AS score",
    )
    rank = F.rank().over(Window.partitionBy("kind").orderBy(F.desc("score")))
    expected_df = df.withColumn("rank", F.when(F.isnotnull("score"), rank))
    assert to_sorted_rows(
        rank_descending(df, "score", "kind", "rank")
    ) == to_sorted_rows(expected_df)


def test_top_n_breaks_ties_by_id(spark):
    values = "(1, 'a', 5), (2, 'a', 9), (3, 'a', 5), (4, 'b', 1)"
    df = spark.sql(f"VALUES {values} AS t(id, kind, score)")
    assert to_sorted_rows(top_n(df, "score", 2, "id", "rank"), "rank", "id") == [
        (1, 2),
        (2, 1),
    ]
    top_per_kind_df = top_n(df, "score", 2, "id", "rank", by=["kind"])
    assert to_sorted_rows(top_per_kind_df, "id", "rank") == [(1, 2), (2, 1), (4, 1)]


def test_large_rankings_are_not_truncated(spark, many_partitions):
    df = spark.range(3000, numPartitions=4).selectExpr(
        "id", "id % 2 AS side", "id AS points"
    )
    top_df = top_n(df, "points", 1200, "id", "place", by=["side"])
    numbered_df = add_row_number(df, ["side"], [F.desc("points")], "place")
    expected_ranks = [(n, 1500 - n // 2) for n in range(3000)]
    assert to_sorted_rows(numbered_df, "id", "place") == expected_ranks
    assert to_sorted_rows(top_df, "id", "place") == expected_ranks[600:]
