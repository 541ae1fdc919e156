"""Legacy imports against a plain-Python reading of the same lines with the csv module."""

import csv
import datetime as dt
import decimal
import os
import re
import sys

import pandas as pd
import pytest

from toolcrib.plans import legacy_jobs as LJ
from toolcrib.sources import legacy
from toolcrib.schemas import LEGACY_LINES
from tests.oracle import assert_same_rows, spark_rows

WS = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def files(folder):
    df = pd.read_parquet(os.path.join(folder, "legacy_lines.parquet")).sort_values(["source", "line_no"])
    out = {}
    for source, g in df.groupby("source"):
        rows = []
        for n, line in zip(g.line_no, g.line):
            if n == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            rows.append((source, int(n), next(csv.reader([text]))))
        out[source] = rows
    return out


def kind(source, table):
    name = source.rsplit("/", 1)[-1]
    in_data = bool(re.search(r"(^|/)data/[^/]*$", source))
    return table.get((name, in_data))


def f(fields, i):
    return fields[i].strip(WS) if i < len(fields) else ""


def present(v):
    return v if v not in ("", "0") else None


def whole(v):
    try:
        d = decimal.Decimal(v)
    except decimal.InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    i = int(d)
    return i if -2**31 <= i < 2**31 else None


def brute_items(folder):
    best = {}
    for source, rows in files(folder).items():
        k = kind(source, legacy.ITEM_FILES)
        for _, _, fs in rows if k else []:
            if k == "data_tools":
                name, cat, qty = present(f(fs, 1)), present(f(fs, 2)), f(fs, 3)
            elif k == "inventory" or present(f(fs, 1)):
                name, cat, qty = present(f(fs, 1)), present(f(fs, 0)), f(fs, 2)
            else:
                name, cat, qty = present(f(fs, 4)), present(f(fs, 5)), f(fs, 6)
            if name is None:
                continue
            q = whole(qty)
            rank = (cat is None, -(q if q is not None else -10**12), cat or "")
            if name not in best or rank < best[name][0]:
                best[name] = (rank, (name, cat, q))
    return [v[1] for v in best.values()]


def brute_ledger(folder):
    tools = pd.read_parquet(os.path.join(folder, "tools.parquet"))
    ids = tools.dropna(subset=["name"]).groupby("name").id.min().to_dict()
    shape = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([+-]\d{2}:\d{2}|Z)?$")
    out = []
    for source, rows in files(folder).items():
        k = kind(source, legacy.LEDGER_FILES)
        for _, n, fs in rows if k else []:
            item, user = (f(fs, 3), f(fs, 1)) if k == "logs" else (f(fs, 2), f(fs, 3))
            action, qty = f(fs, 4), (f(fs, 5) if k in ("logs", "transactions") else "1")
            ts_text = f(fs, 0)
            if not shape.match(ts_text):
                continue
            ts = dt.datetime.fromisoformat(ts_text.replace("Z", "+00:00"))
            ts = ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts
            try:
                qty_ok = decimal.Decimal(qty) == 1
            except decimal.InvalidOperation:
                qty_ok = False
            if action in ("check_out", "check_in") and qty_ok:
                tid = ids.get(item)
                out.append((source, n, None if tid is None else int(tid), user, action,
                            ts.astimezone(dt.timezone.utc).replace(tzinfo=None)))
    return out


def brute_roster(folder):
    pins, active = {}, {}
    for source, rows in files(folder).items():
        k = kind(source, legacy.ROSTER_FILES)
        for _, _, fs in rows if k else []:
            name = f(fs, 0)
            if not name:
                continue
            if k == "users":
                pin = fs[1] if len(fs) > 1 else ""
                pins[name] = max(pins.get(name, pin), pin)
            else:
                active[name] = active.get(name, False) or f(fs, 1) == "1"
    return [(n, pins.get(n), active.get(n)) for n in set(pins) | set(active)]


def brute_notes(folder):
    out = []
    for source, rows in files(folder).items():
        k = kind(source, legacy.NOTE_FILES)
        for _, n, fs in rows if k else []:
            if k == "text_logs":
                log = "extra" if len(fs) > 2 and fs[2] == "Extra Material" else "bags"
                entry = fs[3] if len(fs) > 3 else None
            else:
                log = "extra" if k == "extra_material" else "bags"
                entry = fs[2] if len(fs) > 2 else None
            entry = entry.strip(WS) if entry is not None else None
            if not entry:
                continue
            ts = None
            if re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", fs[0]):
                ts = dt.datetime.fromisoformat(fs[0])
            out.append((source, n, log, fs[1] if len(fs) > 1 else None, entry, ts))
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_items(spark, request, folder):
    d = request.getfixturevalue(folder)
    df = LJ.import_legacy_items(spark, d)
    assert df.columns == ["name", "category", "quantity"]
    assert_same_rows(spark_rows(df), brute_items(d), label="items")


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_ledger(spark, request, folder):
    d = request.getfixturevalue(folder)
    df = LJ.import_legacy_ledger(spark, d)
    assert df.columns == ["source", "line_no", "tool_id", "user_name", "action", "ts"]
    assert_same_rows(spark_rows(df), brute_ledger(d), label="ledger")


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_roster(spark, request, folder):
    d = request.getfixturevalue(folder)
    df = LJ.import_legacy_roster(spark, d)
    assert df.columns == ["name", "pin", "active"]
    assert_same_rows(spark_rows(df), brute_roster(d), label="roster")


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_notes(spark, request, folder):
    d = request.getfixturevalue(folder)
    df = LJ.import_legacy_notes(spark, d)
    assert df.columns == ["source", "line_no", "log", "user_name", "entry", "ts"]
    assert_same_rows(spark_rows(df), brute_notes(d), label="notes")


def test_quoted_fields_and_odd_lines(spark):
    # Made-up export lines: a quoted name with a comma and doubled quotes, a CR, a short row.
    rows = [("x/inventory.csv", 1, "Category,Item,Quantity\r"),
            ("x/inventory.csv", 2, 'Ladders,"Step, ""6ft""",2.0\r'),
            ("x/inventory.csv", 3, ",Step,"),
            ("x/data/tools.csv", 1, "id,name,category,quantity"),
            ("x/data/tools.csv", 2, "u1,Saw,Power Tools,1.5"),
            ("x/tools.csv", 1, "category,item,quantity,ID,NAME,CATEGORY,QUANTITY,CURRENT_OUT"),
            ("x/tools.csv", 2, "0,0,0.0,u2,Drill,Power Tools,3,0")]
    items, rejects = legacy.legacy_items(spark.createDataFrame(rows, LEGACY_LINES))
    got = {r.name: (r.category, r.quantity) for r in items.collect()}
    assert got == {'Step, "6ft"': ("Ladders", 2), "Step": (None, None), "Saw": ("Power Tools", None),
                   "Drill": ("Power Tools", 3)}
    assert rejects.count() == 0


def test_exports_report_covers_every_file(spark, sf01, tmp_path, monkeypatch):
    monkeypatch.setattr(LJ, "run_dir", lambda spark, job: str(tmp_path / job))
    report = LJ.import_legacy_exports(spark, sf01).collect()
    rejects = spark.read.parquet(str(tmp_path / "legacy-exports" / "rejects")).groupBy("source").count().collect()
    assert {r.source: r["count"] for r in rejects} == {r.source: r.rejected for r in report if r.rejected}
    n_files = pd.read_parquet(os.path.join(sf01, "legacy_lines.parquet")).source.nunique()
    assert len(report) == n_files
    assert all(r.kept + r.rejected == r.lines and r.kept >= 0 for r in report)
