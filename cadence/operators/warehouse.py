"""A warehouse of Parquet tables in the Spark catalog, with the load modes of the jobs.

Tables live in one catalog database whose files sit below a shared folder.
Each table has a declared schema and layout (partition columns, bucketing and
sort columns). The load modes are:

``overwrite``   truncate-and-load. The new rows are written to a fresh version
                folder and the table is then pointed at it with
                ``ALTER TABLE ... SET LOCATION``, so readers see either the old
                or the new contents, never a partly written table.
``append``      ``INSERT INTO``: rows are added, existing files untouched.
``insert_ignore``  append only rows whose key is not stored yet (anti-join).
``reset``       drop and recreate the table empty with its declared layout.

Bucketed files must be written by the catalog writer, so a new version of a
bucketed table is filled through a second table at the new folder, whose entry
is dropped again.

A warehouse remembers the version folders that it made itself; only those can be
deleted, once the table has moved on (``delete_replaced``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators.folders import write_folders
from cadence.schemas import ddl
from cadence.session import stored


#: Stands for an empty text in the name of a partition folder, where an empty one would read back as null.
EMPTY_TEXT = "__EMPTY__"


@dataclass(frozen=True)
class TableSpec:
    """Declared columns and physical layout of one table."""

    name: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0
    sort_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = field(default=())
    # Shuffle rows on the partition columns before writing, so each partition
    # folder gets one file instead of one per writing task. Worth it for
    # many small partitions (a dimension by artist), not for a large fact
    # with few partitions, whose writing tasks already hold one time range.
    cluster_on_write: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def partition_text(self) -> list[str]:
        """Partition columns that hold text."""
        return [c for c in self.partition_by if isinstance(self.schema[c].dataType, T.StringType)]


class Warehouse:
    """Catalog database ``database`` with its table files below ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.specs: dict[str, TableSpec] = {}
        self._made: dict[str, list[str]] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'")

    # Names and paths ---------------------------------------------------------

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _new_version(self, name: str) -> str:
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex[:16]}"
        self._made.setdefault(name, []).append(path)
        return path

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    # Definition --------------------------------------------------------------

    def create(self, spec: TableSpec, replace: bool = True) -> None:
        """Create the empty table with its declared layout; drop it first when ``replace``."""
        self.specs[spec.name] = spec
        if replace:
            self.drop(spec.name)
        elif self.exists(spec.name):
            return
        self._define(spec.name, spec, self._new_version(spec.name))

    def _define(self, name: str, spec: TableSpec, location: str) -> None:
        clauses = [f"CREATE TABLE {self.qualified(name)} ({ddl(spec.schema)}) USING parquet"]
        if spec.partition_by:
            clauses.append("PARTITIONED BY (" + ", ".join(f"`{c}`" for c in spec.partition_by) + ")")
        if spec.bucket_by and spec.buckets:
            clause = "CLUSTERED BY (" + ", ".join(f"`{c}`" for c in spec.bucket_by) + ")"
            if spec.sort_by:
                clause += " SORTED BY (" + ", ".join(f"`{c}`" for c in spec.sort_by) + ")"
            clauses.append(clause + f" INTO {spec.buckets} BUCKETS")
        clauses.append(f"LOCATION '{location}'")
        # Partitions are found by listing the table folder rather than kept in the
        # catalog: a version swap then needs no partition repair, and a table with
        # thousands of small partitions is listed in one parallel pass on read.
        key = "spark.sql.hive.manageFilesourcePartitions"
        before = self.spark.conf.get(key, "true")
        self.spark.conf.set(key, "false" if spec.partition_by else before)
        try:
            self.spark.sql(" ".join(clauses))
        finally:
            self.spark.conf.set(key, before)

    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def reset(self, specs: Sequence[TableSpec]) -> None:
        """Drop and recreate every listed table, empty."""
        for spec in specs:
            self.create(spec, replace=True)

    # Loads -------------------------------------------------------------------

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        spec = self.specs[name]
        cols = {f.name: F.col(f.name).cast(f.dataType) for f in spec.schema.fields}
        for name in spec.partition_text:
            cols[name] = F.when(cols[name] == "", EMPTY_TEXT).otherwise(cols[name])
        rows = df.select(*[c.alias(n) for n, c in cols.items()])
        if spec.bucket_by and spec.buckets:
            # One task for each bucket, so that a bucket is one sorted file however many tasks computed the rows.
            rows = rows.repartition(spec.buckets, *spec.bucket_by)
        return rows

    def _spec(self, spec_or_name: TableSpec | str) -> TableSpec:
        if isinstance(spec_or_name, TableSpec):
            if spec_or_name.name not in self.specs or not self.exists(spec_or_name.name):
                self.create(spec_or_name, replace=False)
            self.specs[spec_or_name.name] = spec_or_name
            return spec_or_name
        return self.specs[spec_or_name]

    def overwrite(self, table: TableSpec | str, df: DataFrame) -> DataFrame:
        """Replace the table's rows with ``df`` (truncate-and-load) and return the table."""
        spec = self._spec(table)
        self._replace(spec, df)
        return self.read(spec.name)

    def overwrite_counted(self, table: TableSpec | str, df: DataFrame) -> DataFrame:
        """Replace the rows of a partitioned table; return its partition columns and the ``rows`` of each partition.

        Where tasks write one file for each partition, they count its rows at once, so
        thousands of small files need not be listed and opened again for that.
        """
        spec = self._spec(table)
        sizes = self._replace(spec, df)
        if sizes is None:
            return self.read(spec.name).groupBy(*spec.partition_by).agg(F.count(F.lit(1)).alias("rows"))
        return sizes.select(*self._read_columns(spec, spec.partition_by), "rows")

    def _replace(self, spec: TableSpec, df: DataFrame) -> DataFrame | None:
        """Write ``df`` as the table's new version; returns the rows of each partition if the writing tasks told them."""
        sizes = None
        rows = self._conform(spec.name, df)
        path = self._new_version(spec.name)
        if spec.partition_by and spec.cluster_on_write:
            # A fixed count keeps adaptive execution from folding all folders into one task.
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.repartition(n, *spec.partition_by)
        if spec.bucket_by and spec.buckets:
            filled = f"{spec.name}_{uuid.uuid4().hex[:8]}"
            self._define(filled, spec, path)
            rows.write.insertInto(self.qualified(filled))
            self.drop(filled)
        else:
            mounted = self._mounted(path) if spec.partition_by and spec.cluster_on_write else None
            if mounted:
                sizes = stored(write_folders(rows, mounted, spec.partition_by), f"{spec.name}_sizes")
            else:
                writer = rows.write.mode("error")
                if spec.partition_by:
                    writer = writer.partitionBy(*spec.partition_by)
                writer.parquet(path)
        self.spark.sql(f"ALTER TABLE {self.qualified(spec.name)} SET LOCATION '{path}'")
        return sizes

    def append(self, table: TableSpec | str, df: DataFrame) -> DataFrame:
        """Add ``df`` to the table (INSERT INTO) and return the table."""
        spec = self._spec(table)
        self._conform(spec.name, df).write.insertInto(self.qualified(spec.name))
        return self.read(spec.name)

    def load(self, table: TableSpec | str, df: DataFrame, truncate: bool) -> DataFrame:
        """Truncate-then-insert when ``truncate``, else append."""
        return self.overwrite(table, df) if truncate else self.append(table, df)

    def insert_ignore(self, table: TableSpec | str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append the rows of ``df`` whose key is not stored yet; stored rows stay untouched."""
        spec = self._spec(table)
        stored = self.read(spec.name).select(*key)
        fresh = df.join(stored, list(key), "left_anti")
        return self.append(spec, fresh)

    # Files -------------------------------------------------------------------

    def location(self, name: str) -> str:
        """The folder of the table's current version."""
        told = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return told.where("col_name = 'Location'").first().data_type

    def _mounted(self, folder: str) -> str | None:
        """The new folder's path on the mounted file system, made if it lies there; None in another store."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        system = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if system.getScheme() != "file":
            return None
        system.mkdirs(path)
        return system.makeQualified(path).toUri().getPath()

    def _files(self, folders: str, name: str) -> list:
        spark, spec = self.spark, self.specs[name]
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/{folders}{'/*' * len(spec.partition_by)}/part-*")
        return path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []

    def file_count(self, name: str) -> int:
        """Data files of the table on disk, those of replaced versions included."""
        return len(self._files("v-*", name))

    def file_sizes(self, name: str) -> dict[str, list[int]]:
        """Bytes of each data file of the current version, by folder."""
        sizes: dict[str, list[int]] = {}
        for status in self._files(self.location(name).rstrip("/").rsplit("/", 1)[1], name):
            sizes.setdefault(status.getPath().getParent().toString(), []).append(status.getLen())
        return sizes

    def replaced_versions(self, name: str) -> list[str]:
        """Version folders made by this warehouse object that the table no longer uses."""
        current = self.location(name).rstrip("/").rsplit("/", 1)[1]
        return [path for path in self._made.get(name, []) if path.rsplit("/", 1)[1] != current]

    def delete_replaced(self, name: str) -> None:
        """Delete ``replaced_versions``; folders of other runs stay. A stopped deletion is finished by the next."""
        for folder in self.replaced_versions(name):
            self.delete_folder(folder)
            self._made[name].remove(folder)

    def delete_folder(self, folder: str) -> None:
        """Delete a folder below a version that this warehouse object made; any other is refused."""
        made = [path for paths in self._made.values() for path in paths]
        if not any(f"{folder.split(':', 1)[-1]}/".startswith(f"{path.split(':', 1)[-1]}/") for path in made):
            raise ValueError(f"not made by this run: {folder}")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    # Reads -------------------------------------------------------------------

    def read(self, name: str) -> DataFrame:
        """The table's rows with columns in declared order."""
        df = self.spark.table(f"{self.database}.{name}")
        spec = self.specs.get(name)
        if not spec:
            return df
        return df.select(*self._read_columns(spec, spec.columns))

    def _read_columns(self, spec: TableSpec, names: Sequence[str]) -> list[Column]:
        """Stored columns with empty texts of partition columns as they were."""
        return [F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) if c in spec.partition_text else F.col(c) for c in names]


def open_warehouse(spark: SparkSession, root: str, database: str | None = None) -> Warehouse:
    """A warehouse at ``root``; the database name defaults to a fresh unique one."""
    return Warehouse(spark, root, database or f"cadence_{uuid.uuid4().hex[:12]}")
