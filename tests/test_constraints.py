import pytest

from shelfmart.operators.constraints import (
    Constraints,
    ConstraintViolation,
    constraint_report,
    enforce_constraints,
)
from shelfmart.plans.quality import validation
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.tables import Table
from tests.comparing import to_sorted_rows

CONSTRAINTS = {
    "child": Constraints(
        not_null=["id", "parent_id"],
        unique={"id": ["id"], "pair": ["id", "code"]},
        foreign_keys={"parent_id": "parent.id", "code": "parent.code"},
    ),
    "parent": Constraints(unique={"id": ["id"]}),
}


@pytest.fixture
def tables(spark):
    child_values = "(1, 1, 'a'), (1, 9, 'b'), (1, 9, 'b'), (2, NULL, NULL)"
    return {
        "child": spark.sql(f"VALUES {child_values} AS t(id, parent_id, code)"),
        "parent": spark.sql("VALUES (1, 'a'), (2, 'b') AS t(id, code)"),
    }


def test_report_counts_violations_per_constraint(tables):
    assert to_sorted_rows(constraint_report(tables, CONSTRAINTS)) == [
        ("foreign_key", "child", "code", 0, 4),
        ("foreign_key", "child", "parent_id", 2, 4),
        ("not_null", "child", "id", 0, 4),
        ("not_null", "child", "parent_id", 1, 4),
        ("unique", "child", "id", 2, 4),
        ("unique", "child", "pair", 1, 4),
        ("unique", "parent", "id", 0, 2),
    ]


def test_enforce_raises_with_violation_details_and_accepts_empty_tables(tables):
    with pytest.raises(
        ConstraintViolation, match="foreign_key child.parent_id: 2 rows"
    ):
        enforce_constraints(tables, CONSTRAINTS)
    enforce_constraints({name: df.limit(0) for name, df in tables.items()}, CONSTRAINTS)


def test_source_validation_accepts_clean_and_rejects_dirty_data(
    spark, store, tidy_source, hostile_source
):
    assert validation.validate_sources(Extracts.at(spark, tidy_source), store).passed
    with pytest.raises(ConstraintViolation):
        validation.check_constraints(spark, hostile_source, strict=True)


def test_city_name_in_two_countries_fails_hierarchy_validation(
    spark, store, tidy_source
):
    result = validation.validate_hierarchies(Extracts.at(spark, tidy_source), store)
    assert not result.passed
    assert to_sorted_rows(result.report) == [("duplicate_key", "city", "Oslo", 2)]
