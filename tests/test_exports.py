"""CSV exports: exact round trip of awkward text, and the raw-line parser
against a plain-Python reading of the same rules."""

import os
import re

import pytest

from cohortlift.plans import exports
from cohortlift.sources import csv_exports as X
from cohortlift.sources import tables

NUMERIC = {name for name, t in X.EXPORT_COLUMNS if t.simpleString() != "string"}
WHOLE = {name for name, t in X.EXPORT_COLUMNS if t.simpleString() in ("int", "bigint")}
NUMBER = re.compile(r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$")


def split_outside_quotes(line):
    fields, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
        if ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def reference_parse(line):
    """Return the typed fields of a valid line, or None when malformed."""
    if line.strip() == "" or line.count('"') % 2:
        return None
    raw = split_outside_quotes(line)
    if len(raw) != len(X.EXPORT_COLUMNS):
        return None
    out = []
    for (name, _), f in zip(X.EXPORT_COLUMNS, raw):
        t = f.strip(" ")
        if re.fullmatch(r'"(?:[^"]|"")*"', t):
            t = t[1:-1].replace('""', '"')
        t = t.strip(" ")
        v = None if t in ("", "NA") else t
        if name in NUMERIC and v is not None:
            if not NUMBER.match(v):
                return None
            x = float(v)
            if name in WHOLE:
                if x != int(x):
                    return None
                v = int(x)
            else:
                v = x
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parser_matches_reference_reading(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = tables.export_lines(spark, data_dir).collect()
    parsed = {r["line_id"]: r for r in X.parse_export_lines(tables.export_lines(spark, data_dir)).collect()}
    for ln in lines:
        if ln["line_no"] == 1:
            assert ln["line_id"] not in parsed
            continue
        expected = reference_parse(ln["line"])
        got = parsed[ln["line_id"]]
        if expected is None:
            assert got["reason"] is not None, ln["line"]
        else:
            assert got["reason"] is None, (ln["line"], got["reason"])
            assert tuple(got[name] for name, _ in X.EXPORT_COLUMNS) == pytest.approx(expected), ln["line"]
            base = os.path.basename(ln["file_name"])
            assert got["cohort_type"] == {"clicked_link.csv": "link click", "not_clicked_link.csv": "Not link click"}[base]


def test_line_quality_counts(spark, sf001):
    rows = exports.export_line_quality(spark, sf001).collect()
    lines = tables.export_lines(spark, sf001).collect()
    for r in rows:
        mine = [ln for ln in lines if ln["file_name"] == r["file_name"]]
        data = sorted((ln for ln in mine if ln["line_no"] > 1), key=lambda ln: ln["line_no"])
        seen, repeated = set(), 0
        for ln in data:
            repeated += ln["line"] in seen
            seen.add(ln["line"])
        valid = sum(reference_parse(ln["line"]) is not None for ln in data)
        assert (r["lines"], r["header_lines"], r["valid"], r["malformed"], r["repeated"]) == (
            len(mine), sum(ln["line_no"] == 1 for ln in mine), valid, len(data) - valid, repeated
        )


def test_round_trip_of_awkward_text(spark, tmp_path):
    # Made-up rows with commas, quotes, padding, line breaks, a leading #, empty text and NULLs.
    schema = X.export_schema(upper=True)
    texts = ['a,b', 'say "hi"', "  padded  ", "", None, "plain", "\ttab", "NA-like", "x\ny", 'two\r\n"lines"\n', "#z", "\rw"]
    rows = []
    for i, t in enumerate(texts):
        rows.append((t, "Mobile", None, 1990 + i, 0.5, t, "Frame", 1.5e5, None, 10.25, None, 3.0, i, None, t, "No"))
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "export")
    X.write_headed_csv(df, path)
    back = X.read_headed_csv(spark, path, schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_every_file_has_a_header(spark, tmp_path):
    rows = spark.createDataFrame([(None, " a"), ("", "b"), ("c\nd", None)], "X string, Y string").repartition(3)
    for name, df, lines in (("rows", rows, ['," a"', '"",b', '"c\nd",']), ("none", rows.limit(0), [])):
        X.write_headed_csv(df, str(tmp_path / name))
        files = [p.read_text() for p in (tmp_path / name).glob("part-*") if p.stat().st_size]
        assert files and all(text.startswith("X,Y\n") for text in files)
        assert sorted("".join(text[4:] for text in files).replace("\nd", "d").split()) == sorted(" ".join(lines).replace("\nd", "d").split())
        assert X.read_headed_csv(spark, str(tmp_path / name), df.schema).count() == len(lines)


def test_export_cohort_csv_round_trip(spark, odd):
    counts = {r["file"]: r["rows"] for r in exports.export_cohort_csv(spark, odd).collect()}
    units = tables.distinct_units(spark, odd).collect()
    treated = [u for u in units if u["cohort_type"] == "link click"]
    assert counts == {"clicked_link": len(treated), "not_clicked_link": len(units) - len(treated)}
    from cohortlift.config import job_dir

    out = job_dir(spark, "export_cohort_csv", odd)
    back = X.read_headed_csv(spark, f"{out}/clicked_link", X.export_schema(upper=True)).collect()
    want = sorted((tuple(u[n] for n, _ in X.EXPORT_COLUMNS) for u in treated), key=repr)
    got = sorted((tuple(r) for r in back), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == pytest.approx(w, nan_ok=True)


def test_long_and_inner_quotes_and_large_whole_numbers(spark):
    # Made-up lines: a very long quoted field, quotes inside a field, a count above 2**53.
    names = [n for n, _ in X.EXPORT_COLUMNS]
    clicks = names.index("unique_purchase_clicks")

    def line(first, count="1"):
        fields = [""] * len(names)
        fields[0], fields[clicks] = first, count
        return ",".join(fields)

    texts = ['"' + "x," * 50_000 + '"', 'ab"c,d"e', "plain"]
    counts = ["1", "2", "9007199254740993"]
    rows = [(i, "a/clicked_link.csv", i + 2, line(t, c)) for i, (t, c) in enumerate(zip(texts, counts))]
    parsed = X.parse_export_lines(spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string"))
    got = {r["line_id"]: r for r in parsed.collect()}
    assert [got[i]["reason"] for i in range(3)] == [None] * 3
    assert [got[i][names[0]] for i in range(3)] == ["x," * 50_000, 'ab"c,d"e', "plain"]
    assert [got[i]["unique_purchase_clicks"] for i in range(3)] == [1, 2, 9007199254740993]
