"""Per-key timelines without ordering a key's whole history in one task.

A key (a user) may hold a large share of all rows. Ordered questions over
its timeline (where does a run or a session start, where does the next one
begin) are answered on (key, time chunk) groups, and only small per-chunk
summaries are ordered per key; their count depends on the time span and the
chunk width, not on how many rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_start(
    starts: DataFrame, key: str, chunk: str, position: str, payload: Sequence[str]
) -> DataFrame:
    """Add ``_next_<col>`` for each payload column: its value on the key's next start.

    ``starts`` holds the start rows of runs or sessions with their chunk and a
    position that orders them within the key. The next start is the following
    start in the same chunk, else the first start of the key's next chunk
    that has one; for the key's last start the columns are null.
    """
    cols = [position, *payload]
    in_chunk = Window.partitionBy(key, chunk).orderBy(position)
    local = starts.select("*", *[F.lead(c).over(in_chunk).alias(f"_ln_{c}") for c in cols])
    firsts = starts.groupBy(key, chunk).agg(F.min_by(F.struct(*cols), F.col(position)).alias("_first"))
    per_key = Window.partitionBy(key).orderBy(chunk)
    following = firsts.select(key, chunk, F.lead("_first").over(per_key).alias("_nf"))
    joined = local.join(following, [key, chunk])
    has_local = F.col(f"_ln_{position}").isNotNull()
    out = joined.select(
        *starts.columns,
        *[F.when(has_local, F.col(f"_ln_{c}")).otherwise(F.col(f"_nf.{c}")).alias(f"_next_{c}") for c in cols],
    )
    return out
