import pytest
from pyspark.sql import functions as F

from shelfmart.operators import joins
from tests.comparing import to_sorted_rows


@pytest.fixture
def facts(spark):
    return spark.sql("VALUES (1, 10), (2, 10), (3, 99), (4, NULL) AS t(id, code)")


@pytest.fixture
def codes(spark):
    return spark.sql(
        "VALUES (10, 'ten'), (20, 'twenty'), (NULL, 'none') AS t(code, name)"
    )


def test_lookup_flags_or_drops_unmatched_rows(facts, codes):
    assert to_sorted_rows(joins.lookup(facts, codes, "code", found="known")) == [
        (1, 10, "ten", True),
        (2, 10, "ten", True),
        (3, 99, None, False),
        (4, None, None, False),
    ]
    assert to_sorted_rows(joins.lookup(facts, codes, "code", on_miss="drop"), "id") == [
        (1,),
        (2,),
    ]


def test_strict_lookup_raises_even_when_columns_are_pruned(facts, codes):
    assert (
        joins.lookup(facts.where("id < 3"), codes, "code", on_miss="error").count() == 2
    )
    with pytest.raises(Exception, match='no match for {"code":99}'):
        joins.lookup(facts.where("id < 4"), codes, "code", on_miss="error").count()


def test_lookup_split_separates_matched_and_unmatched_rows(facts, codes):
    matched, unmatched = joins.lookup_split(facts, codes, "code")
    assert to_sorted_rows(matched) == [(1, 10, "ten"), (2, 10, "ten")]
    assert to_sorted_rows(unmatched) == [(3, 99), (4, None)]


def test_semi_and_anti_joins_ignore_duplicate_and_null_lookup_keys(facts, codes):
    duplicated_codes = codes.union(codes)
    assert to_sorted_rows(joins.semi_join(facts, duplicated_codes, "code"), "id") == [
        (1,),
        (2,),
    ]
    assert to_sorted_rows(joins.anti_join(facts, duplicated_codes, "code"), "id") == [
        (3,),
        (4,),
    ]
    assert to_sorted_rows(
        joins.get_new_rows(facts, duplicated_codes, ["code"]), "id"
    ) == [(3,), (4,)]


def test_resolves_role_playing_keys_from_one_dimension(facts, codes):
    roles = {"own": F.col("code"), "double": F.col("code") * 2}
    resolved = joins.lookup_role_playing_keys(
        facts.where("id > 1"), codes, "code", "name", roles
    )
    assert to_sorted_rows(resolved) == [
        (2, 10, "ten", "twenty"),
        (3, 99, None, None),
        (4, None, None, None),
    ]


def test_deduplicate_by_key_keeps_whole_rows(spark):
    df = spark.sql(
        "VALUES (1, 1, 'a'), (1, 2, NULL), (2, 5, 'b') AS t(key, version, value)"
    )
    latest_df = joins.deduplicate_by_key(df, ["key"], greatest="version")
    assert to_sorted_rows(latest_df) == [(1, 2, None), (2, 5, "b")]
    assert to_sorted_rows(joins.deduplicate_by_key(df, ["key"], least="version")) == [
        (1, 1, "a"),
        (2, 5, "b"),
    ]


@pytest.fixture
def skewed(spark, store, configure):
    """Return facts where a third of rows share one key, with AQE tuned to detect the skew."""
    df = spark.range(90_000, numPartitions=8)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    return store.store(
        "facts", df.selectExpr("if(id % 3 = 0, 1, id % 5000) AS key", "id")
    )


def count_skew_joins(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("skew=true")


def test_skew_join_applies_between_aggregations_on_join_key(skewed):
    dim_df = skewed.groupBy("key").agg(F.lit(2).alias("weight"))
    totals = (
        joins.lookup(skewed, dim_df, "key")
        .groupBy("key")
        .agg(F.expr("sum(id * weight)"))
    )
    assert sum(total for _, total in totals.collect()) == 90_000 * 89_999
    assert count_skew_joins(totals) == 1


def test_skew_join_applies_to_consecutive_joins_on_same_key(spark, skewed):
    dim_df = spark.range(6000).selectExpr("id AS key", "id AS weight")
    matched_facts = joins.semi_join(skewed, dim_df, "key")
    referenced_members = joins.semi_join(dim_df, skewed, "key")
    total = joins.lookup(matched_facts, referenced_members, "key").agg(
        F.expr("sum(id + weight - key)")
    )
    assert total.collect()[0][0] == 90_000 * 89_999 // 2
    assert count_skew_joins(total) == 2
