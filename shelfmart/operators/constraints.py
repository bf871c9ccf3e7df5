"""Not-null, unique and foreign key checks, which Parquet does not enforce by itself.

Keys of the same type are tagged with their check ID and share one aggregation, so dozens of
constraints need only a few shuffles. Rows are counted per key before any join, so hot keys do not
cause skew.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.id_sets import count_distinct_in_block, id_block
from shelfmart.operators.quarantine import any_null
from shelfmart.operators.rows import union_all
from shelfmart.sources.tables import Table

_CHECK_NAMES = Table(
    "checks",
    {
        "check": "int",
        "constraint_type": "string",
        "table_name": "string",
        "column_name": "string",
    },
)


class Tables(Protocol):
    def __getitem__(self, name: str, /) -> DataFrame: ...


class ConstraintViolation(ValueError):
    """Raised when data violates a constraint that must hold before it is used."""


@dataclass(frozen=True)
class Constraints:
    """Constraint definitions for one table.

    `unique` maps a key's name in the report to its columns; each duplicate after the first row is
    a violation. `foreign_keys` maps a column to the "table.column" it references; null foreign
    keys are allowed.
    """

    not_null: Sequence[str] = ()
    unique: Mapping[str, Sequence[str]] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


class _Check(NamedTuple):
    check: int
    constraint_type: str
    table_name: str
    column_name: str


def constraint_report(
    tables: Tables, constraints: Mapping[str, Constraints]
) -> DataFrame:
    """Return one row per constraint, passing or failing, with `violations` and `rows_checked`."""
    checks = _build_checks(constraints)
    violations = _count_violations(tables, constraints, checks)
    checks_df = _CHECK_NAMES.seed(
        violations.sparkSession, [check._asdict() for check in checks]
    )
    tagged_dfs = [
        tables[name].select(F.lit(name).alias("table_name")) for name in constraints
    ]
    row_counts = (
        union_all(*tagged_dfs)
        .groupBy("table_name")
        .agg(F.count("*").alias("rows_checked"))
    )
    report = (
        checks_df.join(violations, "check", "left")
        .join(row_counts, "table_name", "left")
        .fillna(0)
    )
    return report.select(*_Check._fields[1:], "violations", "rows_checked")


def enforce_constraints(tables: Tables, constraints: Mapping[str, Constraints]) -> None:
    """Validate the tables and raise `ConstraintViolation` listing any failed constraints."""
    checks = _build_checks(constraints)
    errors = [
        "{1} {2}.{3}: {count} rows".format(*checks[check_id], count=count)
        for check_id, count in sorted(
            _count_violations(tables, constraints, checks).collect()
        )
    ]
    if errors:
        raise ConstraintViolation("; ".join(errors))


def find_ambiguous_members(
    df: DataFrame, member_col: str, parent_col: str
) -> DataFrame:
    """Return the values of `member_col` that have multiple parents, with their `row_count`."""
    grouped = df.where(F.isnotnull(member_col)).groupBy(member_col)
    member_stats = grouped.agg(
        F.count("*").alias("row_count"),
        (F.min(parent_col) != F.max(parent_col)).alias("ambiguous"),
    )
    return member_stats.where("ambiguous").drop("ambiguous")


def _build_checks(constraints: Mapping[str, Constraints]) -> list[_Check]:
    specs = [
        (constraint_type, table, column)
        for table, table_constraints in constraints.items()
        for constraint_type, columns in (
            ("not_null", table_constraints.not_null),
            ("unique", table_constraints.unique),
            ("foreign_key", table_constraints.foreign_keys),
        )
        for column in columns
    ]
    return [_Check(check_id, *spec) for check_id, spec in enumerate(specs)]


def _group_by(items: Iterable, key) -> dict:
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def _count_violations(
    tables: Tables, constraints: Mapping[str, Constraints], checks: Sequence[_Check]
) -> DataFrame:
    """Return the `check` ID and `violations` count for each failed check."""
    checks_by_type = _group_by(checks, lambda check: check.constraint_type)
    violation_dfs = [
        *_find_null_violations(tables, checks_by_type.get("not_null", [])),
        *_find_unique_violations(tables, constraints, checks_by_type.get("unique", [])),
        *_find_foreign_key_violations(
            tables, constraints, checks_by_type.get("foreign_key", [])
        ),
    ]
    return (
        union_all(*violation_dfs)
        .groupBy("check")
        .agg(F.sum("violations").alias("violations"))
    )


def _get_column_types(
    tables: Tables, check: _Check, columns: Sequence[str]
) -> tuple[str, ...]:
    schema = tables[check.table_name].schema
    return tuple(schema[name].dataType.simpleString() for name in columns)


def _stack_check_values(
    tables: Tables, exprs: Mapping[_Check, list[str]], aliases: list[str]
) -> DataFrame:
    """Unpivot `exprs` into `aliases`, one row per check and input row. Scans each table once."""
    stacked_dfs = []
    for table, checks in _group_by(exprs, lambda check: check.table_name).items():
        stack_args = ", ".join(
            arg for check in checks for arg in (str(check.check), *exprs[check])
        )
        stack_expr = (
            f"stack({len(checks)}, {stack_args}) AS (`check`, {', '.join(aliases)})"
        )
        stacked_dfs.append(tables[table].selectExpr(stack_expr))
    return union_all(*stacked_dfs)


def _find_null_violations(
    tables: Tables, checks: Sequence[_Check]
) -> Iterable[DataFrame]:
    # Filter first so predicate pushdown skips Parquet row groups whose statistics show no nulls.
    null_rows = {
        table: tables[table].where(
            any_null(*[check.column_name for check in table_checks])
        )
        for table, table_checks in _group_by(
            checks, lambda check: check.table_name
        ).items()
    }
    if null_rows:
        exprs = {check: [f"bigint(`{check.column_name}` IS NULL)"] for check in checks}
        yield _stack_check_values(null_rows, exprs, ["violations"]).where(
            "violations > 0"
        )


def _find_unique_violations(
    tables: Tables, constraints: Mapping[str, Constraints], checks: Sequence[_Check]
) -> Iterable[DataFrame]:
    def get_key_cols(check: _Check) -> Sequence[str]:
        return constraints[check.table_name].unique[check.column_name]

    for key_types, group in _group_by(
        checks, lambda c: _get_column_types(tables, c, get_key_cols(c))
    ).items():
        aliases = [f"part_{position}" for position in range(len(key_types))]
        keys_df = _stack_check_values(
            tables,
            {c: [f"`{name}`" for name in get_key_cols(c)] for c in group},
            aliases,
        )
        group_cols, distinct_count = aliases, F.lit(1)
        if key_types in (("int",), ("bigint",)):
            group_cols = [id_block(*aliases)]
            distinct_count = F.coalesce(
                count_distinct_in_block(*aliases), distinct_count
            )
        duplicate_counts = keys_df.groupBy("check", *group_cols).agg(
            (F.count("*") - distinct_count).alias("violations")
        )
        yield duplicate_counts.where("violations > 0").select("check", "violations")


def _find_foreign_key_violations(
    tables: Tables, constraints: Mapping[str, Constraints], checks: Sequence[_Check]
) -> Iterable[DataFrame]:
    def get_parent(check: _Check) -> str:
        return constraints[check.table_name].foreign_keys[check.column_name]

    for group in _group_by(
        checks, lambda c: _get_column_types(tables, c, [c.column_name])
    ).values():
        parents = list(dict.fromkeys(map(get_parent, group)))
        parent_dfs = [
            tables[table].selectExpr(
                f"{parent_index} AS parent", f"`{column}` AS value"
            )
            for parent_index, (table, column) in enumerate(
                name.split(".") for name in parents
            )
        ]
        exprs = {
            c: [str(parents.index(get_parent(c))), f"`{c.column_name}`"] for c in group
        }
        child_keys = _stack_check_values(tables, exprs, ["parent", "value"]).where(
            "value IS NOT NULL"
        )
        key_counts = child_keys.groupBy("check", "parent", "value").count()
        # Use an outer join because Spark may push an anti-join below the aggregation.
        parent_keys = (
            union_all(*parent_dfs).distinct().withColumn("is_known", F.lit(True))
        )
        orphans = key_counts.join(parent_keys, ["parent", "value"], "left").where(
            F.isnull("is_known")
        )
        yield orphans.selectExpr("`check`", "count AS violations")
