"""Finds credentials in texts, and weaker candidates beside the parts that complete them."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import id_and_text, map_rows

#: Certain kinds in the order in which spans of one start are listed: pattern, group whose length counts, least length.
CERTAIN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Weak kinds: the part of a credential that they may be, and their pattern.
WEAK = {
    "identifier": ("who", re.compile(r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.I | re.A)),
    "key": ("what", re.compile(r"(?<![\w+/=-])(?=[a-zA-Z+/]*[0-9])(?=[0-9A-Z+/]*[a-z])(?=[0-9a-z+/]*[A-Z])[A-Za-z0-9+/]{20,}={0,2}(?![\w+/=-])", re.A)),
    "endpoint": ("where", re.compile(r"\b(?:https?|ftp|ssh|jdbc:\w+|postgres|mysql|mongodb|redis|amqp)://[^\s\"'<>]+", re.A)),
}
#: Lower-case strings of which each match of a kind contains one.
CONTAINED = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "identifier": ("user", "login", "account", "client"),
    "endpoint": ("://",),
}
PART_OF_CERTAIN = {"assign": "what", "access": "who", "hex": "what"}
KINDS = (*CERTAIN, *WEAK)
SPANS = "array<struct<kind:string,start:int,end:int>>"


def kinds_to_try(text: str) -> set[str]:
    """Kinds that the text may hold, by its longest word and by plain strings that each match contains."""
    low, longest = text.lower(), max(map(len, text.split()), default=0)
    kinds = {kind for kind, strings in CONTAINED.items() if any(s in low for s in strings)}
    return kinds | ({"hex"} if longest >= 32 else set()) | ({"key"} if longest >= 20 else set())


def certain_spans(text: str, kinds: set[str]) -> list[tuple[str, int, int]]:
    """Leftmost matches of each certain kind that are long enough, as code points."""
    tried = [(kind, *how) for kind, how in CERTAIN.items() if kind in kinds]
    return [(kind, m.start(), m.end()) for kind, pattern, group, least in tried for m in pattern.finditer(text) if len(m[group]) >= least]


def linked_spans(text: str, kinds: set[str], known: list[tuple[str, int, int]], reach: int) -> list[tuple[str, int, int]]:
    """Weak candidates whose scope, reach code points to either side, completes a credential.

    An identifier needs a secret value in its scope, a value an identifier, and
    an endpoint both. Parts are compared as whole intervals, through sorted lists.
    Candidates inside certain spans are left out, as those tell more.
    """
    weak = [(kind, part, m.start(), m.end()) for kind, (part, pattern) in WEAK.items() if kind in kinds for m in pattern.finditer(text)]
    if not weak:
        return []
    taken = sorted((start, end) for _, start, end in known)
    ends = [0]
    for _, end in taken:
        ends.append(max(ends[-1], end))
    weak = [w for w in weak if ends[bisect_left(taken, (w[3],))] <= w[2]]
    parts: dict[str, list[tuple[int, int]]] = {"who": [], "what": [], "where": []}
    for part, start, end in [(PART_OF_CERTAIN[k], s, e) for k, s, e in known] + [w[1:] for w in weak]:
        parts[part].append((start, end))
    # By start, with the furthest end up to there, so that a long part reaches as far as its last character.
    reached = {part: (sorted(spans), list(accumulate((e for _, e in sorted(spans)), max))) for part, spans in parts.items()}

    def near(part: str, start: int, end: int) -> bool:
        spans, ends = reached[part]
        before = bisect_left(spans, (end + reach + 1,))
        return before > 0 and ends[before - 1] >= start - reach

    needs = {"who": ("what",), "what": ("who",), "where": ("who", "what")}
    return [(kind, start, end) for kind, part, start, end in weak if all(near(p, start, end) for p in needs[part])]


def credential_spans(text: str, reach: int) -> list[tuple[str, int, int]]:
    kinds = kinds_to_try(text)
    known = certain_spans(text, kinds)
    return known + linked_spans(text, kinds, known, reach)


def find_secrets(docs: DataFrame, reach: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for every row of docs: credentials by kind, start and end in code points.

    Spans are sorted by start, then kind in the order of KINDS. Null and empty
    texts have none.
    """

    def one(ident: object, text: str) -> Iterator[tuple]:
        spans = credential_spans(text, reach)
        yield ident, [{"kind": k, "start": s, "end": e} for k, s, e in sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))]

    ident = docs.schema[id_col].dataType.simpleString()
    return map_rows(id_and_text(docs, id_col, text_col), one, f"id {ident}, spans {SPANS}")


def redacted(text: str, reach: int = 200) -> str:
    """text with every certain or linked credential replaced by its kind in brackets."""
    out, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in credential_spans(text, reach)):
        if start >= done:
            out += text[done:start], f"[{kind}]"
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_secrets(docs: DataFrame, reach: int = 200, text_col: str = "text") -> DataFrame:
    """docs with credentials in the text replaced by their kind; null texts stay null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: redacted(text, reach), na_action="ignore")

    return docs.withColumn(text_col, clean(F.col(text_col)))


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of each certain kind, a hash of the certain spans and all spans as text, for each row."""
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in CERTAIN]
    return found.select("id", *counts, F.sha2(told(certain), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))
