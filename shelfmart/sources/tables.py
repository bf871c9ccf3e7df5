"""Table definitions: name, schema and key columns."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a DataFrame or has a different type."""


@dataclass(frozen=True)
class Table:
    """`columns` maps each name to its Spark SQL type; `partition_by` lists the partition columns."""

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @classmethod
    def like(
        cls, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> "Table":
        return cls(name, dict(df.dtypes), partition_by=tuple(partition_by))

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(
        self, df: DataFrame, mapping: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Select and cast the declared columns; `mapping` maps target names to source names."""
        source_names = mapping or {}
        return df.selectExpr(
            *[
                f"cast(`{source_names.get(name, name)}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            ]
        )

    def verify(self, df: DataFrame) -> None:
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = [
            f"cast(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        ]
        return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")

    def seed(
        self,
        spark: SparkSession,
        rows: Sequence[Mapping[str, object]],
        defaults: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Build a small DataFrame from literal rows; omitted columns use `defaults`, else null."""
        if not rows:
            return self.empty(spark)
        rows_json = json.dumps(
            [{**(defaults or {}), **row} for row in rows], default=str
        )
        string_fields = ", ".join(f"`{name}`: string" for name in self.columns)
        parsed = F.inline(
            F.from_json(F.lit(rows_json), f"array<struct<{string_fields}>>")
        )
        return self.conform(spark.range(1, numPartitions=1).select(parsed))
