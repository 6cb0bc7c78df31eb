"""Table contracts: what a stored table promises.

A contract names a table's schema, key, required columns, text length
limits, defaults and layout. Table creation, constrained loads and the
conformance checks read the same contract.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableContract:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def rules(self) -> list:
        """(rule name, condition that must hold) for a constrained load:
        required columns filled, then text within its length limit."""
        out = [(f"null_{c}", F.col(c).isNotNull()) for c in self.required]
        out += [
            (f"too_long_{c}", F.col(c).isNull() | (F.char_length(c) <= n)) for c, n in self.max_length.items()
        ]
        return out


def check_key_declared(spark: SparkSession, contracts: list[TableContract], tables: dict[str, DataFrame]) -> DataFrame:
    """One row per contract: ``passed`` when it declares a key whose columns
    all exist in the stored table's schema."""
    rows = []
    for c in contracts:
        cols = set(tables[c.name].columns) if c.name in tables else set()
        rows.append((c.name, "key_declared", ",".join(c.key), bool(c.key) and set(c.key) <= cols))
    return spark.createDataFrame(rows, "table_name string, check_name string, column_name string, passed boolean")
