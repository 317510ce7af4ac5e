"""Partition folders of a few rows each, written by tasks straight into a mounted folder.

Without its native library, Hadoop starts a process to set the permissions of every
file and folder that it makes on a mounted file system. For a table with thousands of
small partitions that takes nearly all of the time, so tasks make these folders
themselves, with the names and the layout that Spark's writer gives them.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

#: How Spark names the folder of a null value, and the characters that it escapes in the others.
NULL_FOLDER, ESCAPED = "__HIVE_DEFAULT_PARTITION__", re.compile(r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]")


def folder_value(value: object) -> str:
    """A whole number or text as part of a folder's name."""
    return NULL_FOLDER if value is None else ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", str(value))


class PartitionFile:
    """The Parquet file of one partition; it appears under its name once it is complete."""

    def __init__(self, folder: str, schema: pa.Schema):
        os.makedirs(folder, exist_ok=True)
        self.folder, self.unfinished = folder, f"{folder}/.{uuid.uuid4().hex}"
        self.out = pq.ParquetWriter(self.unfinished, schema)

    def finish(self) -> int:
        """Rows of the finished file, as its footer tells."""
        self.out.close()
        rows = pq.read_metadata(self.unfinished).num_rows
        os.replace(self.unfinished, f"{self.folder}/part-0.parquet")
        return rows


def write_folders(rows: DataFrame, path: str, partition_by: tuple[str, ...]) -> DataFrame:
    """Write one Parquet file for each partition below ``path``, a folder that all tasks can reach.

    All rows of a partition must be in one task. Returns the partition columns and the
    number of ``rows`` in each file, which is written when that is asked for. A repeated
    task replaces what the first attempt wrote.
    """
    columns = [c for c in rows.columns if c not in partition_by]
    told = rows.select(*partition_by).withColumn("rows", F.lit(0).cast("long")).schema

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, file = None, None
        for batch in batches:
            finished, start, values = [], 0, batch.select(columns)
            for key, same in groupby(zip(*(batch.column(c).to_pylist() for c in partition_by))):
                if file is None or key != open_key:
                    if file:
                        finished.append((*open_key, file.finish()))
                    folder = "/".join([path, *(f"{c}={folder_value(v)}" for c, v in zip(partition_by, key))])
                    open_key, file = key, PartitionFile(folder, values.schema)
                length = sum(1 for _ in same)
                file.out.write_batch(values.slice(start, length))
                start += length
            yield as_batch(finished)
        if file:
            yield as_batch([(*open_key, file.finish())])

    def as_batch(finished: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(told.names, row)) for row in finished], to_arrow_schema(told))

    return rows.sortWithinPartitions(*partition_by).mapInArrow(write, told)
