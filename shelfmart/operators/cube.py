"""OLAP cubes: named measures and attributes over a star schema, compiled to joins and aggregates.

Attributes are referenced as "dimension.attribute". A query joins only the dimensions it references.
Fact rows with no matching dimension member are kept with null attributes, so totals stay complete.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.amounts import ratio
from shelfmart.functions.text import label
from shelfmart.operators.joins import skew_join, lookup, semi_join
from shelfmart.operators.rows import union_all
from shelfmart.sources.scratch import materialize_with_stats

GROUPING_ID_COLUMN = "totalled"
LEVEL_COLUMN = "level_name"

Totals = Literal["rollup", "cube"] | Mapping[str, Sequence[str]] | None


class UnknownName(ValueError):
    """Raised when a query references an unknown measure, dimension, attribute or level."""


def choose(options: Mapping, name: str, kind: str):
    if name not in options:
        raise UnknownName(
            f"unknown {kind} {name!r}; choose from {', '.join(options) or 'none'}"
        )
    return options[name]


@dataclass(frozen=True)
class Measure:
    """An aggregate of `value`, a SQL expression over the fact table's columns."""

    value: str
    aggregate: Literal["sum", "count", "min", "max", "count_distinct"] = "sum"
    type: str = "bigint"


@dataclass(frozen=True)
class Ratio:
    """The ratio of two measures, `part` / `whole`, computed per cell after aggregation."""

    part: str
    whole: str


@dataclass(frozen=True)
class Dimension:
    """A dimension used to group and filter a fact table.

    members:      returns the dimension table, with one row per key unless `many_to_many` is set.
    on:           maps the fact table's foreign key columns to the dimension's key columns.
    attributes:   SQL expressions over the dimension's columns.
    from_fact:    attributes derived directly from the fact row, which need no join.
    levels:       maps hierarchy level names to attributes, from the top down.
    within:       maps attributes that are unique only within a parent to that parent, such as
                  city to country. The parent is always included with the attribute.
    many_to_many: `members` is a bridge table, and a fact row counts in full for each member.
    """

    members: Callable[[], DataFrame] | None = None
    on: Mapping[str, str] = field(default_factory=dict)
    attributes: Mapping[str, str] = field(default_factory=dict)
    from_fact: Mapping[str, str] = field(default_factory=dict)
    levels: Mapping[str, str] = field(default_factory=dict)
    within: Mapping[str, str] = field(default_factory=dict)
    many_to_many: bool = False


@dataclass(frozen=True)
class Header:
    """A header table shared by multiple fact rows, such as orders for order lines.

    Fact rows with no matching header are dropped. The listed `dimensions` are joined to the smaller
    header table, so the fact table is shuffled only once.
    """

    rows: Callable[[], DataFrame]
    on: str
    dimensions: Sequence[str]


class _Attribute(NamedTuple):
    column: str
    value: str
    joined_from: str | None


@dataclass(frozen=True)
class Cube:
    """A fact table with its measures and dimensions. `fact` is called only after query validation.

    For `staged` dimensions, a query first materializes the required columns. If the result is small
    enough, it is broadcast, which avoids shuffling the fact table for the join.
    """

    fact: Callable[[], DataFrame]
    measures: Mapping[str, Measure | Ratio]
    dimensions: Mapping[str, Dimension]
    header: Header | None = None
    staged: Sequence[str] = ()

    def attribute_names(self) -> list[str]:
        return [
            f"{name}.{attribute}"
            for name, dimension in self.dimensions.items()
            for attribute in {**dimension.attributes, **dimension.from_fact}
        ]

    def query(
        self,
        measures: Sequence[str] | Mapping[str, str],
        by: Sequence[str] | Mapping[str, str] = (),
        where: Mapping[str, object] | None = None,
        totals: Totals = None,
        unknown: str | None = None,
        empty_total: bool = False,
    ) -> DataFrame:
        """Aggregate the measures and return one row per non-empty cell.

        measures:    measure names, or a mapping from output column to measure name.
        by:          attributes to group by, or a mapping from output column to attribute. Without
                     a mapping, "date.year" is aliased to `date_year`.
        where:       maps each attribute to a value, a collection of values, or a function that
                     builds a condition from its column. None matches the Unknown member.
        totals:      "rollup" or "cube" adds subtotal rows and a `totalled` bitmask whose highest
                     bit is the first attribute. A mapping from level name to output columns
                     returns only those grouping sets, with a `level_name` column.
        unknown:     the label that replaces null in string attributes.
        empty_total: when computing subtotals, include the grand total even if no fact rows match.

        With a many-to-many attribute, a fact row counts once in every matching cell and once in
        each total, so the cells may not sum to their totals.
        """
        measures_by_alias = (
            dict(measures)
            if isinstance(measures, Mapping)
            else {m: m for m in measures}
        )
        if not measures_by_alias:
            raise ValueError("a query needs at least one measure")
        paths = (
            dict(by)
            if isinstance(by, Mapping)
            else {p.replace(".", "_"): p for p in by}
        )
        axes = self._axes(paths, paths)
        filters = {
            self._attribute(path): criterion
            for path, criterion in (where or {}).items()
        }
        aggregates = self._aggregates(measures_by_alias.values())
        resolved_query = _ResolvedQuery(
            self, aggregates, list(paths), axes, filters, unknown, empty_total
        )
        levels = [
            tuple(self._axes(paths, level))
            for level in _resolve_grouping_sets(list(paths), totals)
        ]
        cells = resolved_query.cells(levels)

        level_cols = []
        if isinstance(totals, Mapping):
            level_names = {
                _grouping_mask(list(paths), level): name
                for name, level in totals.items()
            }
            level_cols = [label(GROUPING_ID_COLUMN, level_names).alias(LEVEL_COLUMN)]
        elif totals:
            level_cols = [GROUPING_ID_COLUMN]
        measure_cols = [
            self._value(name).alias(alias) for alias, name in measures_by_alias.items()
        ]
        return cells.select(*level_cols, *axes, *measure_cols)

    def drill(
        self,
        dimension: str,
        measures: Sequence[str] | Mapping[str, str],
        down_to: str | None = None,
        where: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Aggregate at each hierarchy level from 'all' down, naming columns after attributes."""
        hierarchy = choose(self.dimensions, dimension, "dimension").levels
        lowest_level = down_to or next(reversed(list(hierarchy)), "")
        choose(hierarchy, lowest_level, f"level of {dimension}")
        levels, columns = {"all": []}, []
        for name, attribute in hierarchy.items():
            columns = levels[name] = [*columns, attribute]
            if name == lowest_level:
                break
        by = {attribute: f"{dimension}.{attribute}" for attribute in columns}
        return self.query(measures, by, where, totals=levels)

    def _attribute(self, path: str) -> _Attribute:
        dim_name, _, name = path.partition(".")
        dimension = choose(self.dimensions, dim_name, "dimension")
        expr = choose(
            {**dimension.attributes, **dimension.from_fact},
            name,
            f"{dim_name} attribute",
        )
        return _Attribute(
            f"_{dim_name}_{name}",
            expr,
            None if name in dimension.from_fact else dim_name,
        )

    def _axes(
        self, paths: Mapping[str, str], columns: Iterable[str]
    ) -> dict[str, _Attribute]:
        """Resolve `columns` to attributes, each preceded by its parent if not already requested."""
        axes = {}
        for column in columns:
            attribute = self._attribute(paths[column])
            dim_name, _, name = paths[column].partition(".")
            parent = self.dimensions[dim_name].within.get(name)
            if parent and f"{dim_name}.{parent}" not in paths.values():
                axes[f"{dim_name}_{parent}"] = self._attribute(f"{dim_name}.{parent}")
            axes[column] = attribute
        return axes

    def _aggregates(self, names: Iterable[str]) -> dict[str, Measure]:
        """Map internal column names to base measures, expanding ratios into their operands."""
        aggregates = {}
        for name in names:
            measure = choose(self.measures, name, "measure")
            if isinstance(measure, Ratio):
                aggregates |= self._aggregates([measure.part, measure.whole])
            else:
                aggregates[f"__{name}"] = measure
        return aggregates

    def _value(self, name: str) -> Column:
        measure = self.measures[name]
        if isinstance(measure, Ratio):
            return ratio(self._value(measure.part), self._value(measure.whole))
        return F.col(f"__{name}").cast(measure.type)


def drill_across(
    cubes: Mapping[str, Cube],
    measures: Sequence[str],
    by: Sequence[str] | Mapping[str, str] = (),
    where: Mapping[str, object] | None = None,
    totals: Totals = None,
    unknown: str | None = None,
) -> DataFrame:
    """Combine measures from one or more cubes, grouped by conformed dimension attributes.

    "sales.revenue" is aliased to `sales_revenue` and is null in cells populated only by other
    cubes. Each cube is aggregated separately to avoid fan-out between fact tables.
    """
    if not measures:
        raise ValueError("a query needs at least one measure")
    measures_by_cube = {}
    for path in measures:
        name, _, measure = path.partition(".")
        choose(choose(cubes, name, "cube").measures, measure, "measure")
        measures_by_cube.setdefault(name, {})[f"{name}_{measure}"] = measure
    results = [
        cubes[name].query(selected, by, where, totals, unknown)
        for name, selected in measures_by_cube.items()
    ]
    if len(results) == 1:
        return results[0]
    measure_cols = dict.fromkeys(path.replace(".", "_") for path in measures)
    group_cols = [column for column in results[0].columns if column not in measure_cols]
    return (
        union_all(*results)
        .groupBy(*group_cols)
        .agg(*[F.max(name).alias(name) for name in measure_cols])
    )


@dataclass(frozen=True)
class _ResolvedQuery:
    """A cube query with resolved measures, axes (keyed by output column) and filters."""

    cube: Cube
    aggregates: Mapping[str, Measure]
    requested: Sequence[str]
    axes: Mapping[str, _Attribute]
    slices: Mapping[_Attribute, object]
    unknown: str | None
    empty_total: bool

    def cells(self, levels: Sequence[tuple[str, ...]]) -> DataFrame:
        facts = self._facts(has_subtotals=len(levels) > 1)
        # Summing bridged rows into a total would count a fact row once per member. To avoid double
        # counting, each level joins only the many-to-many attributes that it groups by.
        levels_by_bridge = {}
        for level in levels:
            attributes = [self.axes[column] for column in level]
            levels_by_bridge.setdefault(
                tuple(filter(self._is_bridged, attributes)), []
            ).append(level)
        return union_all(
            *[
                self._totalled(self._bridged(facts, attributes), grouping_sets)
                for attributes, grouping_sets in levels_by_bridge.items()
            ]
        )

    def _facts(self, has_subtotals: bool) -> DataFrame:
        """Return filtered facts with all non-bridged attributes, pre-aggregated if beneficial."""
        referenced_attrs = list(dict.fromkeys([*self.axes.values(), *self.slices]))
        fact_attrs = [
            attribute for attribute in referenced_attrs if not attribute.joined_from
        ]
        joins = _group_by_dimension(
            a for a in referenced_attrs if a.joined_from and not self._is_bridged(a)
        )

        df = self.cube.fact()
        resolved = list(fact_attrs)
        header = self.cube.header
        if header:
            header_joins = {
                name: joins.pop(name) for name in header.dimensions if name in joins
            }
            df = lookup(
                df, self._joined(header.rows(), header_joins), header.on, on_miss="drop"
            )
            resolved += chain(*header_joins.values())
        df = df.selectExpr(
            "*",
            *[f"{attribute.value} AS {attribute.column}" for attribute in fact_attrs],
            *[
                f"{_fact_measure_expr(measure)} AS {column}"
                for column, measure in self.aggregates.items()
            ],
        )
        df = self._sliced(df, fact_attrs)
        for name, attributes in _group_by_dimension(
            filter(self._is_bridged, self.slices)
        ).items():
            filtered_members = self._sliced(self._members(name, attributes), attributes)
            df = semi_join(df, filtered_members, self.cube.dimensions[name].on)

        # When joining a single unfiltered dimension, pre-aggregate by the join key.
        pre_aggregate = len(joins) == 1 and not any(
            a.joined_from in joins for a in self.slices
        )
        # Grouping by both the dimension key and the bridge key would barely reduce the row count.
        has_bridge = any(map(self._is_bridged, self.axes.values()))
        pre_aggregate &= not (
            has_bridge and any(name in self.cube.staged for name in joins)
        )
        if pre_aggregate:
            df = self._summed(df, resolved)
        df = self._joined(df, joins)

        # Bridge joins and subtotals multiply rows, so aggregate first to limit the fan-out.
        if has_bridge or (has_subtotals and not pre_aggregate):
            df = self._summed(
                df, resolved=[a for a in referenced_attrs if not self._is_bridged(a)]
            )
        return df

    def _joined(
        self, df: DataFrame, joins: Mapping[str, Sequence[_Attribute]]
    ) -> DataFrame:
        for name, attributes in joins.items():
            df = lookup(
                df, self._members(name, attributes), self.cube.dimensions[name].on
            )
            df = self._sliced(df, attributes)
        return df

    def _summed(self, df: DataFrame, resolved: Sequence[_Attribute]) -> DataFrame:
        """Pre-aggregate by the resolved axes and the foreign keys needed to join the others."""
        keys, agg_exprs = [], []
        for axis in self.axes.values():
            keys += (
                [axis.column]
                if axis in resolved
                else self.cube.dimensions[axis.joined_from].on
            )
        for column, measure in self.aggregates.items():
            if measure.aggregate == "count_distinct":
                keys.append(column)
            else:
                agg_exprs.append(_aggregate_measure(column, measure))
        keys = list(dict.fromkeys(keys))
        return (
            df.groupBy(*keys).agg(*agg_exprs)
            if agg_exprs
            else df.select(*keys).distinct()
        )

    def _bridged(self, df: DataFrame, bridge_attrs: Sequence[_Attribute]) -> DataFrame:
        for name, attributes in _group_by_dimension(bridge_attrs).items():
            join_keys = self.cube.dimensions[name].on
            required_attrs = _group_by_dimension([*attributes, *self.slices])[name]
            members = self._sliced(self._members(name, required_attrs), required_attrs)
            bridge = members.select(
                *join_keys.values(), *[a.column for a in attributes]
            ).distinct()
            df = skew_join(df, bridge, join_keys, shared=True)
        return df

    def _totalled(self, df: DataFrame, levels: Sequence[tuple[str, ...]]) -> DataFrame:
        group_cols = [
            column for column in self.axes if any(column in level for level in levels)
        ]
        df = df.select(
            *[F.col(self.axes[c].column).alias(c) for c in group_cols], *self.aggregates
        )
        agg_exprs = [
            _aggregate_measure(column, measure)
            for column, measure in self.aggregates.items()
        ]
        mask = F.lit(_grouping_mask(self.requested, group_cols))
        if len(levels) == 1:
            return (
                df.groupBy(*group_cols)
                .agg(*agg_exprs)
                .withColumn(GROUPING_ID_COLUMN, mask)
            )
        for column in self.requested:
            if column in group_cols:
                mask += F.grouping(column) * _grouping_bit(self.requested, column)
        return aggregate_grouping_sets(
            df, levels, [*agg_exprs, mask.alias(GROUPING_ID_COLUMN)], self.empty_total
        )

    def _is_bridged(self, attribute: _Attribute) -> bool:
        name = attribute.joined_from
        return name is not None and self.cube.dimensions[name].many_to_many

    def _members(self, name: str, attributes: Sequence[_Attribute]) -> DataFrame:
        dimension = self.cube.dimensions[name]
        exprs = [f"{attribute.value} AS {attribute.column}" for attribute in attributes]
        members = dimension.members().selectExpr(*dimension.on.values(), *exprs)
        return materialize_with_stats(members) if name in self.cube.staged else members

    def _sliced(self, df: DataFrame, attributes: Sequence[_Attribute]) -> DataFrame:
        """Fill nulls in `attributes` with the `unknown` label, if set, then apply their filters."""
        if self.unknown is not None and attributes:
            df = df.fillna(self.unknown, [attribute.column for attribute in attributes])
        for attribute in attributes:
            if attribute in self.slices:
                is_string = dict(df.dtypes)[attribute.column] == "string"
                unknown_label = self.unknown if is_string else None
                condition = _build_filter_condition(
                    F.col(attribute.column), self.slices[attribute], unknown_label
                )
                df = df.where(condition)
        return df


def aggregate_grouping_sets(
    df: DataFrame,
    levels: Sequence[Sequence[str]],
    agg_exprs: Sequence[Column],
    empty_total: bool,
) -> DataFrame:
    """Aggregate by each grouping set in `levels`. The aggregate expressions must ignore nulls.

    Spark returns no grand total for empty input. With `empty_total`, a placeholder row of nulls
    is added to ensure there is one.
    """
    columns = list(dict.fromkeys(column for level in levels for column in level))
    grouping_sets = [list(level) for level in levels]
    if not empty_total:
        return df.groupingSets(grouping_sets, *columns).agg(*agg_exprs)
    placeholder_df = df.sparkSession.sql("SELECT false AS _occupied")
    padded_df = union_all(df.withColumn("_occupied", F.lit(True)), placeholder_df)
    keep_cell = F.max("_occupied") | (F.grouping_id() == (1 << len(columns)) - 1)
    cells = padded_df.groupingSets(grouping_sets, *columns).agg(
        *agg_exprs, keep_cell.alias("_is_shown")
    )
    return cells.where("_is_shown").drop("_is_shown")


def _group_by_dimension(
    attributes: Iterable[_Attribute],
) -> dict[str, list[_Attribute]]:
    groups = {}
    for attribute in dict.fromkeys(attributes):
        groups.setdefault(attribute.joined_from, []).append(attribute)
    return groups


def _build_filter_condition(
    attribute: Column, criterion: object, unknown: str | None
) -> Column:
    if callable(criterion):
        return criterion(attribute)
    values = (
        list(criterion)
        if isinstance(criterion, (list, tuple, set, frozenset))
        else [criterion]
    )
    matches_value = attribute.isin([value for value in values if value is not None])
    return (
        matches_value | attribute.eqNullSafe(unknown)
        if None in values
        else matches_value
    )


def _fact_measure_expr(measure: Measure) -> str:
    """Return a measure's row-level SQL. Counts become 0/1 flags so they can be re-aggregated."""
    if measure.aggregate == "count":
        return f"cast(({measure.value}) IS NOT NULL AS bigint)"
    return measure.value


def _aggregate_measure(column: str, measure: Measure) -> Column:
    count_exprs = {
        "count": f"coalesce(sum({column}), 0)",
        "count_distinct": f"count(DISTINCT {column})",
    }
    return F.expr(
        count_exprs.get(measure.aggregate, f"{measure.aggregate}({column})")
    ).alias(column)


def _resolve_grouping_sets(
    columns: Sequence[str], totals: Totals
) -> list[tuple[str, ...]]:
    """Expand `totals` into grouping sets over `columns`."""
    if not totals:
        return [tuple(columns)]
    if isinstance(totals, Mapping):
        for column in {column for level in totals.values() for column in level}:
            choose(dict.fromkeys(columns), column, "column in totals")
        levels = [tuple(c for c in columns if c in level) for level in totals.values()]
        if len(set(levels)) < len(levels):
            raise ValueError("two levels of totals have the same columns")
        return levels
    sizes = range(len(columns) + 1)
    sets_by_mode = {
        "rollup": (tuple(columns[:size]) for size in sizes),
        "cube": (subset for size in sizes for subset in combinations(columns, size)),
    }
    return list(choose(sets_by_mode, totals, "kind of totals"))


def _grouping_bit(columns: Sequence[str], column: str) -> int:
    return 1 << (len(columns) - 1 - columns.index(column))


def _grouping_mask(columns: Sequence[str], group_cols: Sequence[str]) -> int:
    return sum(
        _grouping_bit(columns, column) for column in columns if column not in group_cols
    )
