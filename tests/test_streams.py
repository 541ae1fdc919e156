"""Streams equal their single-batch answers, for file splits, re-deliveries and restarts."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from toolcrib.plans import lending_jobs as L
from toolcrib.plans import reports as R
from toolcrib.plans import stream_jobs as S
from toolcrib.schemas import LEDGER
from toolcrib.session import run_dir
from toolcrib.sources.tables import Tables
from toolcrib.streaming import ledger_streams, lending_stream, sinks
from tests.oracle import assert_same_rows, check_against_sql, spark_rows, sql_rows, duckdb_for

CASES = {
    "current_holder_stream": (S.current_holder_stream, S.CURRENT_HOLDER_STREAM_SQL,
                              ["tool_id", "holder", "last_ts", "last_id"]),
    "hourly_activity_stream": (S.hourly_activity_stream, S.HOURLY_ACTIVITY_STREAM_SQL,
                               ["window_start", "check_outs", "check_ins", "other_rows"]),
    "activity_feed_stream": (S.activity_feed_stream, R.RECENT_ACTIVITY_FEED_SQL,
                             ["id", "ts", "user_name", "action", "tool_name"]),
    "lending_request_stream": (S.lending_request_stream, L.LENDING_REQUEST_STREAM_SQL,
                               ["id", "tool_id", "user_name", "action", "is_admin", "ts", "outcome", "out_after",
                                "holder_after"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, sf01, name):
    job, sql, cols = CASES[name]
    check_against_sql(job(spark, sf01), sf01, sql, label=name, columns=cols)


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql_on_odd_rows(spark, odd, name):
    job, sql, cols = CASES[name]
    check_against_sql(job(spark, odd), odd, sql, label=name, columns=cols)


def _write_chunks(table: pa.Table, folder: str, chunks: list[pa.Table], stem: str) -> list[str]:
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"{stem}-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def test_holder_stream_ignores_arrival_order(spark, sf01):
    ledger = pq.read_table(os.path.join(sf01, "ledger.parquet"))
    n = ledger.num_rows
    # Reverse arrival: the newest rows arrive first, in four files.
    shuffled = ledger.take(pa.array(list(range(n))[::-1]))
    folder = tempfile.mkdtemp(prefix="holders-in-")
    bounds = [i * n // 4 for i in range(5)]
    _write_chunks(ledger, folder, [shuffled.slice(a, b - a) for a, b in zip(bounds, bounds[1:])], "ledger")
    out = run_dir(spark, "test-holders")
    stream = ledger_streams.read_ledger_stream(spark, folder, max_files=1)
    ledger_streams.run_holder_stream(stream, f"{out}/t", f"{out}/c").awaitTermination()
    got = sinks.read_latest(spark, f"{out}/t", ["tool_id"]).select("tool_id", "holder", "last_ts", "last_id")
    assert_same_rows(spark_rows(got), sql_rows(duckdb_for(sf01), S.CURRENT_HOLDER_STREAM_SQL), label="holders")


def test_lending_stream_split_redelivery_and_restart(spark, sf01):
    reqs = pq.read_table(os.path.join(sf01, "requests.parquet"))
    order = pc.sort_indices(reqs, sort_keys=[("ts", "ascending"), ("id", "ascending")])
    reqs = reqs.take(order)
    n = reqs.num_rows
    parts = [reqs.slice(0, n // 3), reqs.slice(n // 3, n // 3), reqs.slice(2 * (n // 3), n)]
    # Re-deliver the last rows of the first part inside the third part.
    parts[2] = pa.concat_tables([parts[2], parts[0].slice(parts[0].num_rows - 25, 25)])
    folder = tempfile.mkdtemp(prefix="requests-in-")
    _write_chunks(reqs, folder, parts[:2], "requests")
    t = Tables(spark, sf01)
    out = run_dir(spark, "test-lending-stream")
    args = (t("tools", ["id", "quantity", "current_out"]), t("ledger"), f"{out}/o", f"{out}/l", f"{out}/c")
    lending_stream.run_lending_stream(lending_stream.read_request_stream(spark, folder, max_files=1),
                                      *args).awaitTermination()
    path = os.path.join(folder, "requests-002.parquet")
    pq.write_table(parts[2], path)
    os.utime(path, (2_000_000, 2_000_000))
    lending_stream.run_lending_stream(lending_stream.read_request_stream(spark, folder, max_files=1),
                                      *args).awaitTermination()
    got = lending_stream.stream_outcomes(spark, f"{out}/o")
    assert_same_rows(spark_rows(got), sql_rows(duckdb_for(sf01), L.LENDING_REQUEST_STREAM_SQL), label="stream")
    ledger_rows = sinks.read_all(spark, f"{out}/l")
    assert ledger_rows.count() == got.where("outcome = 'ok'").count()
    assert ledger_rows.select("id").distinct().count() == ledger_rows.count()


def test_hourly_counts_include_late_rows(spark, sf01):
    ledger = pq.read_table(os.path.join(sf01, "ledger.parquet"))
    order = pc.sort_indices(ledger, sort_keys=[("id", "ascending")])
    ledger = ledger.take(order)
    n = ledger.num_rows
    folder = tempfile.mkdtemp(prefix="ledger-in-")
    bounds = [i * n // 5 for i in range(6)]
    _write_chunks(ledger, folder, [ledger.slice(a, b - a) for a, b in zip(bounds, bounds[1:])], "ledger")
    out = run_dir(spark, "test-hourly")
    stream = ledger_streams.read_ledger_stream(spark, folder, max_files=1)
    ledger_streams.run_hourly_stream(stream, f"{out}/t", f"{out}/c").awaitTermination()
    got = sinks.read_latest(spark, f"{out}/t", ["window_start"])
    assert_same_rows(spark_rows(got.select("window_start", "check_outs", "check_ins", "other_rows")),
                     sql_rows(duckdb_for(sf01), S.HOURLY_ACTIVITY_STREAM_SQL), label="hourly")


def test_a_row_two_years_late_is_counted(spark):
    out = run_dir(spark, "test-late")
    now = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)
    for number, late in enumerate([dt.timedelta(0), dt.timedelta(0), dt.timedelta(days=730)]):
        spark.createDataFrame([(number, 1, "ana", "check_out", now - late)], LEDGER).coalesce(1).write.mode(
            "append").parquet(f"{out}/in")
        stream = ledger_streams.read_ledger_stream(spark, f"{out}/in")
        ledger_streams.run_hourly_stream(stream, f"{out}/t", f"{out}/c").awaitTermination()
    got = sinks.read_latest(spark, f"{out}/t", ["window_start"]).orderBy("window_start").collect()
    assert [r.check_outs for r in got] == [1, 2]


def test_lending_stream_with_state_compaction(spark, sf01, monkeypatch):
    monkeypatch.setattr(lending_stream, "COMPACT_EVERY", 2)
    reqs = pq.read_table(os.path.join(sf01, "requests.parquet"))
    reqs = reqs.take(pc.sort_indices(reqs, sort_keys=[("ts", "ascending"), ("id", "ascending")]))
    n = reqs.num_rows
    bounds = [i * n // 5 for i in range(6)]
    folder = tempfile.mkdtemp(prefix="requests-compact-")
    _write_chunks(reqs, folder, [reqs.slice(a, b - a) for a, b in zip(bounds, bounds[1:])], "requests")
    t = Tables(spark, sf01)
    out = run_dir(spark, "test-lending-compact")
    lending_stream.run_lending_stream(lending_stream.read_request_stream(spark, folder, max_files=1),
                                      t("tools", ["id", "quantity", "current_out"]), t("ledger"), f"{out}/o",
                                      f"{out}/l", f"{out}/c").awaitTermination()
    progress = spark.read.parquet(f"{out}/c-state/progress")
    assert {r.full_since for r in progress.collect()} == {0, 2, 4}
    got = lending_stream.stream_outcomes(spark, f"{out}/o")
    assert_same_rows(spark_rows(got), sql_rows(duckdb_for(sf01), L.LENDING_REQUEST_STREAM_SQL), label="compact")


def test_holder_table_compaction_keeps_latest_rows(spark, sf01):
    ledger = pq.read_table(os.path.join(sf01, "ledger.parquet"))
    n = ledger.num_rows
    bounds = [i * n // 6 for i in range(7)]
    folder = tempfile.mkdtemp(prefix="holders-compact-")
    _write_chunks(ledger, folder, [ledger.slice(a, b - a) for a, b in zip(bounds, bounds[1:])], "ledger")
    out = run_dir(spark, "test-holders-compact")
    stream = ledger_streams.read_ledger_stream(spark, folder, max_files=1)
    q = (ledger_streams.holder_state(stream).writeStream.outputMode("update")
         .foreachBatch(sinks.keyed_writer(f"{out}/t", ["tool_id"], compact_every=2))
         .option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.read.parquet(f"{out}/t").where("_full").select(sinks.BATCH_COL).distinct().count() >= 2
    got = sinks.read_latest(spark, f"{out}/t", ["tool_id"]).select("tool_id", "holder", "last_ts", "last_id")
    assert_same_rows(spark_rows(got), sql_rows(duckdb_for(sf01), S.CURRENT_HOLDER_STREAM_SQL), label="compact")


def _clicks(rows):
    """Made-up clicks ``(id, tool_id, user_name, action, hour)``."""
    day = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    columns = list(zip(*[(i, tool, user, action, False, day + dt.timedelta(hours=hour))
                         for i, tool, user, action, hour in rows]))
    names = ["id", "tool_id", "user_name", "action", "is_admin", "ts"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.timestamp("us", tz="UTC")]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def test_lending_stream_gives_every_click_an_outcome(spark):
    tools = spark.createDataFrame([(1, 5, 0)], "id long, quantity int, current_out int")
    ledger = spark.createDataFrame([], LEDGER)
    folder, out = tempfile.mkdtemp(prefix="requests-late-"), run_dir(spark, "test-lending-late")
    first = (1, 1, "ana", "check_out", 5)
    batches = [[first], [(2, 1, "bo", "check_out", 4), (3, 1, "bo", "check_out", 6)], [first], [first],
               [(4, 1, "bo", "check_in", 7), (5, 9, "bo", "check_out", 1)]]
    for number, rows in enumerate(batches):  # each batch meets a restarted stream
        pq.write_table(_clicks(rows), os.path.join(folder, f"{number}.parquet"))
        lending_stream.run_lending_stream(lending_stream.read_request_stream(spark, folder), tools, ledger, f"{out}/o",
                                          f"{out}/l", f"{out}/c").awaitTermination()
    got = {r.id: (r.outcome, r.out_after, r.holder_after) for r in lending_stream.stream_outcomes(spark, f"{out}/o").collect()}
    assert got == {1: ("ok", 1, "ana"), 2: ("late", 1, "ana"), 3: ("ok", 2, "bo"), 4: ("ok", 1, None),
                   5: ("unknown_item", None, None)}
    assert sorted(r.id for r in sinks.read_all(spark, f"{out}/l").collect()) == [1, 2, 3]


@pytest.mark.parametrize("name", sorted(CASES))
def test_streams_read_tables_stored_as_folders(spark, odd, name):
    base = tempfile.mkdtemp(prefix="folder-tables-")
    for table in ("tools", "ledger", "requests"):
        rows = pq.read_table(os.path.join(odd, f"{table}.parquet"))
        os.mkdir(os.path.join(base, f"{table}.parquet"))
        half = rows.num_rows // 2
        for part, piece in enumerate((rows.slice(0, half), rows.slice(half))):
            pq.write_table(piece, os.path.join(base, f"{table}.parquet", f"part-{part}.parquet"))
    job, sql, cols = CASES[name]
    check_against_sql(job(spark, base), odd, sql, label=name, columns=cols)
