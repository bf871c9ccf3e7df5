"""Read source tables in full, by extract date, or as the latest record per key."""

import hashlib
from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.dates import date_literal, timestamp_literal
from shelfmart.sources.schemas import EXTRACT_DATE, SOURCE_TABLES


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema from a Parquet file or directory."""
    return spark.read.schema(SOURCE_TABLES[name].ddl).parquet(
        source_path(source_dir, name)
    )


def incremental_scan(df: DataFrame, column: str, watermark: datetime) -> DataFrame:
    """Return rows strictly after the watermark, treating dates as 00:00 on that day.

    The watermark literal matches the column's type to allow predicate pushdown.
    """
    is_date = dict(df.dtypes)[column] == "date"
    lower_bound = (
        date_literal(watermark.date()) if is_date else timestamp_literal(watermark)
    )
    return df.where(F.col(column) > lower_bound)


class Extracts:
    """Access source tables by name, e.g. `extracts["book"]` or `extracts.on(day)["book"]`."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = cache(read_table)

    @classmethod
    def at(cls, spark: SparkSession, source_dir: str) -> "Extracts":
        return cls(lambda name: read_source(spark, source_dir, name))

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def on(self, extract_date: date) -> "Extracts":
        """Filter to rows extracted on `extract_date`."""
        return self._where(F.col(EXTRACT_DATE) == date_literal(extract_date))

    def through(self, end_date: date) -> "Extracts":
        """Filter to rows extracted on or before `end_date`."""
        return self._where(F.col(EXTRACT_DATE) <= date_literal(end_date))

    def between(self, previous_date: date | None, end_date: date) -> "Extracts":
        """Filter to rows extracted after `previous_date`, if given, and on or before `end_date`."""
        extracts = self.through(end_date)
        return (
            extracts._where(F.col(EXTRACT_DATE) > previous_date)
            if previous_date
            else extracts
        )

    def latest(self) -> "Extracts":
        """Return one row per key, from the latest extract containing that key."""
        return Extracts(self.settled)

    def earliest(self) -> "Extracts":
        """Return one row per key, from the earliest extract containing that key."""
        return Extracts(lambda name: self.settled(name, SOURCE_TABLES[name].columns))

    def settled(self, name: str, as_first_delivered: Collection[str] = ()) -> DataFrame:
        """Return the latest values per key, or the earliest for columns in `as_first_delivered`."""
        table = SOURCE_TABLES[name]
        # Aggregate each column separately so unused columns can be pruned from the scan.
        agg_functions = {
            column: "min_by" if column in as_first_delivered else "max_by"
            for column in table.columns
            if column not in table.keys
        }
        aggregates = [
            F.expr(f"{func}({c}, {EXTRACT_DATE}) AS {c}")
            for c, func in agg_functions.items()
        ]
        return self[name].groupBy(*table.keys).agg(*aggregates)

    def run_dates(self, *table_names: str) -> list[date]:
        """Return the distinct extract dates across the given tables, in ascending order."""
        extract_dates = reduce(
            DataFrame.union, [self[name].select(EXTRACT_DATE) for name in table_names]
        )
        return sorted(row[0] for row in extract_dates.distinct().collect())

    def load_label(
        self, load_type: str, as_of: datetime, table_names: Collection[str]
    ) -> str:
        """Build a label for a full load of the given tables that changes with each new extract."""
        tagged_dates = [
            self[name].select(F.lit(name), EXTRACT_DATE) for name in table_names
        ]
        extract_keys = sorted(
            map(tuple, reduce(DataFrame.union, tagged_dates).distinct().collect())
        )
        digest = hashlib.sha256(repr(extract_keys).encode()).hexdigest()[:12]
        return f"{load_type}-{as_of:%Y-%m-%dT%H%M%S}-{digest}"

    def _where(self, condition: Column) -> "Extracts":
        return Extracts(lambda name: self[name].where(condition))
