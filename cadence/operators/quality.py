"""Declarative data-quality checks.

A check is an aggregate Column over one table and the value it must give.
All checks of one table are computed in a single pass (one ``agg``), every
result is returned as a DataFrame row, and only then is a failure raised, so
one failing check never hides the others.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


log = logging.getLogger("cadence")


class QualityCheckError(RuntimeError):
    """Raised after all checks ran when at least one did not pass; ``rows`` holds every result.

    A load job adds the rows that its tables hold as ``table_counts``.
    """

    def __init__(self, failed: list[str], rows: Sequence[Row] = ()):
        super().__init__("quality checks failed: " + ", ".join(failed))
        self.failed = failed
        self.rows = list(rows)
        self.table_counts: list[Row] = []


@dataclass(frozen=True)
class Check:
    name: str
    table: str
    aggregate: Column
    expected: int


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("actual", T.LongType()),
        T.StructField("expected", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def run_checks(spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate every check (one aggregation per table) and return one row per check."""
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    parts = []
    for table, group in by_table.items():
        row = tables[table].agg(*[c.aggregate.cast("long").alias(f"_c{i}") for i, c in enumerate(group)])
        stack = F.inline(
            F.array(
                *[
                    F.struct(F.lit(c.name).alias("check_name"), F.col(f"_c{i}").alias("actual"),
                             F.lit(c.expected).cast("long").alias("expected"))
                    for i, c in enumerate(group)
                ]
            )
        )
        parts.append(row.select(stack))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "actual", "expected", (F.col("actual") == F.col("expected")).alias("passed"))


def report_failures(results: DataFrame, on_failure: str = "raise", name_cols: Sequence[str] = ("check_name",)) -> DataFrame:
    """Act on failed checks after all ran: ``raise``, ``log`` an error, or ``ignore``.

    The checks run once: their rows, one for each check, come to the driver and
    are returned from there, or as the error's ``rows``.
    """
    if on_failure == "ignore":
        return results
    rows = results.collect()
    failed = ["/".join(str(r[c]) for c in name_cols) for r in rows if not r["passed"]]
    if failed:
        if on_failure == "raise":
            raise QualityCheckError(failed, rows)
        log.error("quality checks failed: %s", ", ".join(failed))
    return results.sparkSession.createDataFrame(rows, results.schema)


def null_counts(table: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Per column: rows where it is null, and whether that is zero. One pass over the table."""
    row = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows")) for c in columns])
    )
    return row.select(F.lit(table_name).alias("table_name"), stack).select(
        "table_name", "column_name", "null_rows", (F.col("null_rows") == 0).alias("passed")
    )


def key_duplicates(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-null key values that occur more than once, and the rows beyond the first."""
    counts = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    dup = counts.where(F.col("_n") > 1).agg(
        F.count(F.lit(1)).alias("duplicate_keys"), F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("extra_rows")
    )
    return dup.select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col("duplicate_keys").cast("long"),
        F.col("extra_rows").cast("long"),
        (F.col("duplicate_keys") == 0).alias("passed"),
    )


def too_long(table: DataFrame, table_name: str, limits: Mapping[str, int]) -> DataFrame:
    """Per text column: non-null values whose UTF-8 encoding exceeds the declared byte limit."""
    cols = list(limits)
    row = table.agg(*[F.count_if(F.octet_length(F.col(c)) > F.lit(limits[c])).alias(c) for c in cols])
    stack = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(limits[c]).cast("int").alias("max_bytes"),
                         F.col(c).cast("long").alias("too_long"))
                for c in cols
            ]
        )
    )
    return row.select(F.lit(table_name).alias("table_name"), stack).select(
        "table_name", "column_name", "max_bytes", "too_long", (F.col("too_long") == 0).alias("passed")
    )
