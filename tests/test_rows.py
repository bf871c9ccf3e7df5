from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfmart.operators import rows as edits
from shelfmart.sources.tables import SchemaMismatch, Table
from tests.comparing import to_sorted_rows


@pytest.fixture
def rows(spark):
    return spark.sql(
        "VALUES (1, 'a', 5), (2, 'b', 50), (3, 'ccc', NULL) AS t(id, name, size)"
    )


def test_conditional_split_routes_by_first_matching_condition(rows):
    conditions = {"large": F.col("size") > 10, "sized": F.col("size") > 0}
    outputs = edits.conditional_split(rows, conditions, default="rest")
    assert {
        name: to_sorted_rows(output_df, "id") for name, output_df in outputs.items()
    } == {
        "large": [(2,)],
        "sized": [(1,)],
        "rest": [(3,)],
    }


def test_any_differs_is_null_safe(spark):
    pairs_df = spark.sql(
        "VALUES (1, NULL, NULL), (2, NULL, 'a'), (3, 'a', 'A') AS t(id, old, new)"
    )
    assert to_sorted_rows(
        pairs_df.where(~edits.any_differs([("old", "new")])), "id"
    ) == [(1,)]


def test_update_overwrites_only_specified_columns_of_matching_rows(spark, rows):
    changes_df = spark.sql("VALUES (1, NULL, 0), (9, 'z', 0) AS t(id, name, size)")
    updated_df = edits.update_by_key(rows, changes_df, ["id"], ["name"])
    assert to_sorted_rows(updated_df) == [(1, None, 5), (2, "b", 50), (3, "ccc", None)]


def test_delete_and_union(spark, rows):
    delete_keys_df = spark.sql("VALUES (1), (1), (3), (NULL) AS t(id)")
    remaining_df = edits.delete_by_key(rows, delete_keys_df, ["id"])
    union_df = edits.union_all(remaining_df, spark.sql("SELECT 7 AS id"))
    assert to_sorted_rows(union_df) == [(2, "b", 50), (7, None, None)]


def test_cast_raises_instead_of_truncating_or_returning_null(rows):
    cast_df = edits.cast_columns(rows, {"size": "string"}, widths={"name": 3})
    assert to_sorted_rows(cast_df) == [(1, "a", "5"), (2, "b", "50"), (3, "ccc", None)]
    with pytest.raises(Exception, match="does not fit name: ccc"):
        edits.cast_columns(rows, {}, widths={"name": 2}).collect()
    with pytest.raises(Exception, match="does not fit name"):
        edits.cast_columns(rows, {"name": "int"}).collect()


def test_partial_sums_are_merged_and_all_null_groups_stay_null(rows):
    totals_df = edits.merge_partial_sums([rows, rows.where("id > 1")], ["id"], ["size"])
    assert to_sorted_rows(totals_df) == [(1, 5), (2, 100), (3, None)]


def test_seed_applies_column_defaults(spark):
    table = Table(
        "t", {"name": "string", "day": "date", "at": "timestamp_ntz", "on": "boolean"}
    )
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    literal_rows = [
        {"name": 'it\'s "é"', "at": timestamp},
        {"day": date(1900, 1, 1), "on": True},
    ]
    assert to_sorted_rows(table.seed(spark, literal_rows, defaults={"on": False})) == [
        (None, date(1900, 1, 1), None, True),
        ('it\'s "é"', None, timestamp, False),
    ]


def test_table_maps_columns_and_validates_schema(rows):
    table = Table("t", {"id": "bigint", "title": "string"})
    table.verify(table.conform(rows, mapping={"title": "name"}))
    with pytest.raises(
        SchemaMismatch, match="id is int, expected bigint; title is missing"
    ):
        table.verify(rows)
