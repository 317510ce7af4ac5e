"""Pairs of texts that share most of their letter groups, found without comparing all pairs.

The letter groups of a text are the three-character pieces of its words. Two texts
that are alike by half share at least half of the groups of each, so they share one
of the first groups of both once groups are in one order. With the rarest first,
common groups hardly ever bring two texts together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.session import stored

#: Least share of the letter groups of either text that two alike texts have in common.
LIKENESS = 0.5
#: A group in more than this share of the texts counts as common; there are few such groups whatever the number of texts.
COMMON = 1 / 1000


def letter_groups(text: Column) -> Column:
    """Distinct three-character pieces of the text's words, each with two spaces before and one after it, in lower case."""
    words = F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    pieces = F.transform(words, lambda w: F.transform(F.sequence(F.lit(1), F.length(w) - 2), lambda at: F.substring(w, at, F.lit(3))))
    return F.array_distinct(F.flatten(pieces))


def likeness(a: Column, a_groups: Column, b: Column, b_groups: Column) -> Column:
    """Groups in both texts divided by groups in either; equal texts 1, others without groups 0."""
    either = F.size(F.array_union(a_groups, b_groups))
    return F.when(a == b, 1.0).when(either == 0, 0.0).otherwise(F.size(F.array_intersect(a_groups, b_groups)) / either)


def marks(groups: Column) -> Column:
    """The groups as 64 bits, one set for each by its hash; groups may share a bit."""
    bit = lambda g: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(g), F.lit(64)).cast("int"))
    return F.aggregate(groups, F.lit(0).cast("long"), lambda seen, g: seen.bitwiseOR(bit(g)))


def may_be_alike(a_size: Column, a_marks: Column, b_size: Column, b_marks: Column) -> Column:
    """False only for texts that are less alike than ``LIKENESS``, told by the number of their groups and their marks.

    A bit that only one text has stands for at least one group that the other lacks.
    """
    lacks = lambda one, other: F.bit_count(one.bitwiseAND(F.bitwise_not(other)))
    shared = F.least(a_size - lacks(a_marks, b_marks), b_size - lacks(b_marks, a_marks))
    return shared * (1 + LIKENESS) >= (a_size + b_size) * LIKENESS


def first_groups(texts: DataFrame, name: str) -> DataFrame:
    """Distinct texts of column ``name`` with their letter groups in ``<name>_groups`` and the rarest of them in ``<name>_first``.

    Texts without groups, which are alike only if equal, have themselves in their place.
    """
    distinct = stored(texts.select(name).distinct().withColumn("_groups", letter_groups(F.col(name))), "letter_groups")
    groups = distinct.select(name, F.size("_groups").alias("_size"), F.explode("_groups").alias("_group"))
    common = groups.groupBy("_group").agg(F.count("*").alias("_times")).where(F.col("_times") > COMMON * distinct.count())
    ranked = groups.join(F.broadcast(common), "_group", "left").groupBy(name, "_size").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("_times", F.lit(0)).alias("times"), F.col("_group").alias("group")))).alias("_ranked")
    )
    kept = F.col("_size") - F.ceil(F.col("_size") * LIKENESS).cast("int") + 1
    ranked = ranked.select(name, F.transform(F.slice("_ranked", 1, kept), lambda g: g["group"]).alias("_first"))
    return distinct.join(ranked, name, "left").select(
        name, F.col("_groups").alias(f"{name}_groups"), F.coalesce("_first", F.array(F.concat(F.lit("="), F.col(name)))).alias(f"{name}_first")
    )
