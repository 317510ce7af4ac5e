"""Raw JSON and CSV lines: typed like a plain line-by-line parser would, rejects kept aside."""

from __future__ import annotations

import csv
import json
import re

import pytest

from cadence import runs, schemas
from cadence.plans import loads

INT = re.compile(r"^[+-]?\d+$")


def _typed(text, kind):
    if text is None:
        return None
    if kind == "string":
        return text
    t = text.strip()
    if kind in ("int", "bigint"):
        if not INT.match(t):
            return None
        v = int(t)
        bound = 2**31 if kind == "int" else 2**63
        return v if -bound <= v < bound else None
    try:
        return float(t)
    except ValueError:
        return None


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return v


def expected_json_row(body):
    try:
        obj = json.loads(body, parse_int=str, parse_float=str)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return tuple(_typed(_as_text(obj.get(n)), t.simpleString()) for n, t in schemas.LOG_FIELDS)


def test_json_lines_match_a_line_parser(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet").collect()
    want, rejected = {}, set()
    for r in lines:
        row = expected_json_row(r.body)
        if row is None:
            rejected.add((r.src_file, r.src_line))
        else:
            want[(r.src_file, r.src_line)] = row
    got = {(r.src_file, r.src_line): tuple(r)[2:] for r in runs.log_json_parse(spark, sf001).collect()}
    assert set(got) == set(want)
    diffs = [k for k in want if got[k] != want[k]]
    assert not diffs, [(got[k], want[k]) for k in diffs[:3]]
    rej = {(r.src_file, r.src_line) for r in runs.raw_line_rejects(spark, sf001).collect() if r.source == "log_lines"}
    assert rej == rejected


def test_path_load_equals_parse_without_source_columns(spark, sf001):
    parsed = [tuple(r)[2:] for r in runs.log_json_parse(spark, sf001).collect()]
    by_path = [tuple(r) for r in runs.log_jsonpath_load(spark, sf001).collect()]
    assert sorted(parsed, key=repr) == sorted(by_path, key=repr)


CSV_TYPES = [t.simpleString() for _, t in schemas.CSV_FIELDS]


def expected_csv_row(body):
    fields = next(csv.reader([body], delimiter=",", quotechar='"', doublequote=True))
    if len(fields) != 17:
        return None
    return tuple(_typed(f if f != "" else None, t) for f, t in zip(fields, CSV_TYPES))


def test_csv_lines_match_a_line_parser(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/event_csv_lines.parquet").collect()
    want, rejected = {}, set()
    for r in lines:
        if r.src_line == 1:
            continue
        row = expected_csv_row(r.body)
        if row is None:
            rejected.add((r.src_file, r.src_line))
        else:
            want[(r.src_file, r.src_line)] = row
    got = {(r.src_file, r.src_line): tuple(r)[2:] for r in runs.event_csv_parse(spark, sf001).collect()}
    assert set(got) == set(want)
    diffs = [k for k in want if got[k] != want[k]]
    assert not diffs, [(got[k], want[k]) for k in diffs[:3]]
    rej = {(r.src_file, r.src_line) for r in runs.raw_line_rejects(spark, sf001).collect() if r.source == "event_csv_lines"}
    assert rej == rejected


def test_curated_csv_round_trip(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/event_csv_lines.parquet")
    direct = loads.curated_rows(loads.parse_event_csv(lines)).collect()
    back = runs.curated_event_csv(spark, sf001).collect()
    assert sorted(map(tuple, direct), key=repr) == sorted(map(tuple, back), key=repr)
    assert all(r.artist for r in back)


def test_event_csv_audit_counts(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/event_csv_lines.parquet").collect()
    audit = runs.event_csv_load_audit(spark, sf001).collect()[0]
    assert audit.files == len({r.src_file for r in lines})
    assert audit.lines == sum(1 for r in lines if r.src_line != 1)
    assert audit.curated_rows == runs.curated_event_csv(spark, sf001).count()


@pytest.mark.parametrize("fn", ["log_json_parse", "event_csv_parse"])
def test_every_line_loaded_or_rejected(spark, sf001, fn):
    table = "log_lines" if fn == "log_json_parse" else "event_csv_lines"
    lines = spark.read.parquet(f"{sf001}/{table}.parquet")
    data_lines = lines.count() - (lines.where("src_line = 1").count() if table == "event_csv_lines" else 0)
    loaded = getattr(runs, fn)(spark, sf001).count()
    rejected = runs.raw_line_rejects(spark, sf001).where(f"source = '{table}'").count()
    assert loaded + rejected == data_lines
