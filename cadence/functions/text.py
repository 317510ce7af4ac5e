"""Text normalisation for matching names that clients spell in several ways."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing featured-artist credit: " feat. X", " ft. X", " featuring X".
FEATURING = r"\s+(feat\.|ft\.|featuring)\s.*$"
# "Name, The" written for "The Name".
TRAILING_THE = r"^(.*),\s*the$"


def normalised_title(c: Column) -> Column:
    """Lower-case title with outer white space removed."""
    return F.lower(F.trim(c))


def normalised_artist(c: Column) -> Column:
    """Lower-case artist name with the common spelling variants folded together.

    Folds case, outer white space, a trailing featured-artist credit, "X, The"
    for "The X" and "&" for "and".
    """
    s = F.lower(F.trim(c))
    s = F.regexp_replace(s, FEATURING, "")
    s = F.regexp_replace(s, TRAILING_THE, "the $1")
    s = F.regexp_replace(s, r"\s*&\s*", " and ")
    return F.regexp_replace(s, r"\s+", " ")
