"""Applies Python functions to Arrow batches of a table's rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from cadence.session import run_dir


def arrow_schema(ddl: str) -> pa.Schema:
    parsed = _parse_datatype_string(ddl)
    assert isinstance(parsed, StructType)
    return to_arrow_schema(parsed)


def map_rows(rows: DataFrame, per_row: Callable[..., Iterable[tuple]], schema: str, prepare: Callable[[], tuple] = tuple) -> DataFrame:
    """Rows that per_row yields for each input row, which it gets as positional arguments.

    prepare runs once per task; what it returns comes first among the arguments.
    Batches hold few rows, so that very long texts do not pile up in memory.
    """
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = prepare()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                made = [row for values in zip(*(c.to_pylist() for c in part.columns)) for row in per_row(*ready, *values)]
                if made:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), out.types)], schema=out)

    return rows.mapInArrow(run, schema)


def stored(rows: DataFrame, **options: str) -> DataFrame:
    """rows written as Parquet to the shared folder and read again: cuts lineage as a checkpoint does, in fewer bytes."""
    path = run_dir(rows.sparkSession, "rows")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.parquet(path)


def id_and_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text as UTF-8 bytes), a null text as no bytes; other columns go."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text), a null text as an empty one; other columns go."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
