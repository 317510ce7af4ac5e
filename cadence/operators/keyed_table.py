"""A stored table that batches change by key, rewriting only the parts that hold their keys.

Rows are dealt to parts by a hash of the key, and every part has versions. A batch
writes new versions of the parts it touches and then commits them with one file, so
readers see all of a batch or nothing. A batch that is delivered again after its
commit changes nothing, which is what a restarted stream needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence import schemas
from cadence.operators.warehouse import TableSpec, Warehouse
from cadence.session import run_dir


class KeyedTable:
    """Table ``name`` of a warehouse with columns ``schema``, in ``parts`` parts by a hash of ``key``."""

    def __init__(self, wh: Warehouse, name: str, schema: T.StructType, key: str, parts: int = 64):
        self.wh, self.columns, self.key, self.parts = wh, schema.names, key, parts
        placed = T.StructType([*schema.fields, *schemas.struct(("part", schemas.I), ("version", schemas.S)).fields])
        self.rows = TableSpec(name, placed, partition_by=("part", "version"), key=(key,))
        self.commits = TableSpec(f"{name}_commits", schemas.struct(("part", schemas.I), ("version", schemas.S), ("batch", schemas.L)))
        for spec in (self.rows, self.commits):
            wh.create(spec, replace=False)
        self._made: set[str] = set()
        self._replaced: list[tuple[int, str]] = []

    def current(self) -> dict[int, tuple[str, int]]:
        """Version and batch of each part; one row for each part reaches the driver."""
        latest = self.wh.read(self.commits.name).groupBy("part").agg(F.max_by("version", "batch").alias("version"), F.max("batch").alias("batch"))
        return {row.part: (row.version, row.batch) for row in latest.collect()}

    def read(self) -> DataFrame:
        """Rows of the current versions."""
        return self._rows_of(self.current())

    def _rows_of(self, parts: dict[int, tuple[str, int]]) -> DataFrame:
        """Rows of the given versions of parts; other folders are not read."""
        current = F.array(*(F.lit(f"{part}/{version}") for part, (version, _) in parts.items())).cast("array<string>")
        rows = self.wh.read(self.rows.name).where(F.array_contains(current, F.concat_ws("/", "part", "version")))
        return rows.select(*self.columns)

    def merge(self, batch: int, incoming: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the parts that hold keys of ``incoming`` by what ``combine`` makes of their rows and the incoming ones.

        Batches are numbered upwards; one that is not above the last commit is ignored.
        """
        spark, current = self.wh.spark, self.current()
        if any(batch <= last for _, last in current.values()):
            return
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
        path = run_dir(spark, f"{self.rows.name}_batch")
        incoming.where(F.col(self.key).isNotNull()).write.parquet(path)
        incoming = spark.read.schema(incoming.schema).parquet(path)
        touched = sorted(row[0] for row in incoming.select(part).distinct().collect())
        if not touched:
            return
        version = uuid.uuid4().hex
        stored = self._rows_of({p: current[p] for p in touched if p in current})
        merged = combine(stored, incoming).withColumns({"part": part, "version": F.lit(version)})
        self.wh.append(self.rows.name, merged.repartition(len(touched), "part"))
        self._made.add(version)
        told = spark.createDataFrame([(p, version, batch) for p in touched], self.commits.schema)
        self.wh.append(self.commits.name, told.coalesce(1))
        self._tidy([(p, current[p][0]) for p in touched if p in current])

    def _tidy(self, replaced: list[tuple[int, str]]) -> None:
        """Delete what the batch before replaced, if this object wrote it; readers may still use what this one did."""
        folder = self.wh.location(self.rows.name)
        for part, version in self._replaced:
            self.wh.delete_folder(f"{folder}/part={part}/version={version}")
        self._replaced = [(part, version) for part, version in replaced if version in self._made]
