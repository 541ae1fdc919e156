"""Bulk table changes as pure functions: (snapshot, change batch) -> new snapshot.

Parquet tables take no UPDATE or DELETE, so every change returns new DataFrames
that a job writes to a fresh path. Change tables carry a ``seq`` column for click
order; "last write wins" and "first write wins" are per-key picks on it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql import types as T

from toolcrib.functions.text import strip_ws
from toolcrib.operators.sequence import number_rows
from toolcrib.schemas import ITEM_COLS, NOW, PHOTO_COLS, TableSpec
from toolcrib.session import ensure_checkpoint_dir, saved


def max_id(*cols: tuple[DataFrame, str]) -> int:
    """The largest value over several (table, column) pairs: one scalar via the driver."""
    best = 0
    for df, col in cols:
        v = df.agg(F.max(col)).first()[0]
        if v is not None and v > best:
            best = v
    return best


def _lit_null(dtype: T.DataType) -> Column:
    return F.lit(None).cast(dtype)


# ---------------------------------------------------------------- items by name

def upsert_items(tools: DataFrame, upserts: DataFrame, new_id_floor: int) -> tuple[DataFrame, DataFrame]:
    """Apply form submissions keyed by stripped name; returns (per-key result, new catalog).

    Per key the greatest ``seq`` wins. A catalog row whose stored name equals the key
    exactly keeps its id, counter and photos and takes the winner's category and
    quantity; other keys become new items with ids above ``new_id_floor``.
    """
    keyed = upserts.select("seq", strip_ws("name").alias("_key"), "category", "quantity")
    keyed = keyed.where(F.length("_key") > 0)
    win = (keyed.groupBy("_key")
                .agg(F.max_by(F.struct("seq", "category", "quantity"), "seq").alias("_w"))
                .select("_key", "_w.seq", "_w.category", "_w.quantity"))
    by_name = (tools.where(F.col("name").isNotNull()).groupBy("name")
                    .agg(F.min_by(F.struct("id", "current_out"), "id").alias("_t"))
                    .select(F.col("name").alias("_tname"), F.col("_t.id").alias("_tid"),
                            F.col("_t.current_out").alias("_tout")))
    matched = win.join(by_name, win._key == by_name._tname, "left")
    old = matched.where(F.col("_tid").isNotNull()).select(
        F.col("_key").alias("name"), F.col("_tid").alias("id"), "category", "quantity",
        F.col("_tout").alias("current_out"), F.lit(False).alias("is_new"))
    new = number_rows(matched.where(F.col("_tid").isNull()).select("_key", "seq", "category", "quantity"),
                      ["seq"], name="id", start=new_id_floor)
    new = new.select(F.col("_key").alias("name"), "id", "category", "quantity",
                     F.lit(0).alias("current_out"), F.lit(True).alias("is_new"))
    result = old.unionByName(new)

    upd = win.select(F.col("_key").alias("_ukey"), F.col("category").alias("_ucat"),
                     F.col("quantity").alias("_uqty"))
    j = tools.join(upd, tools.name == upd._ukey, "left")
    hit = F.col("_ukey").isNotNull()
    updated = j.select(*[F.when(hit, F.col("_ucat")).otherwise(F.col("category")).alias("category")
                         if c == "category" else
                         F.when(hit, F.col("_uqty")).otherwise(F.col("quantity")).alias("quantity")
                         if c == "quantity" else F.col(c) for c in tools.columns])
    added = new.select(*[F.col(c) if c in ("id", "name", "category", "quantity", "current_out")
                         else _lit_null(tools.schema[c].dataType).alias(c) for c in tools.columns])
    return result, updated.unionByName(added)


# ---------------------------------------------------------------- items by id

def edit_items(tools: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply edits by id; returns (per-edit outcome with new values, new catalog).

    Outcomes: ``unknown_item``; ``name_clash`` when the stripped new name is held by
    another catalog item or claimed by a lower-seq edit of another known item;
    ``applied`` for the last non-clashing edit of an item; ``superseded`` otherwise.
    """
    ids = tools.select(F.col("id").alias("_tid")).distinct()
    e = edits.select("seq", "tool_id", strip_ws("name").alias("new_name"), "category", "quantity")
    e = e.join(ids, e.tool_id == ids._tid, "left").withColumn("_known", F.col("_tid").isNotNull()).drop("_tid")
    names = (tools.where(F.col("name").isNotNull()).groupBy("name")
                  .agg(F.min("id").alias("_lo"), F.max("id").alias("_hi"))
                  .withColumnRenamed("name", "_held"))
    e = e.join(names, e.new_name == names._held, "left")
    held_by_other = F.col("_lo").isNotNull() & ((F.col("_lo") != F.col("tool_id")) | (F.col("_hi") != F.col("tool_id")))
    # Claimed by an earlier edit of another known item: per name, the earliest claim
    # and the earliest claim by a different item. Plain aggregates, combined map-side,
    # so one name shared by a third of the edits (a blank name, say) splits fine.
    claims = (e.where(F.col("_known")).groupBy("new_name", "tool_id").agg(F.min("seq").alias("_first")))
    best = claims.groupBy("new_name").agg(F.min_by("tool_id", F.struct("_first", "tool_id")).alias("_t1"),
                                          F.min("_first").alias("_s1"))
    second = (claims.join(best, "new_name").where(F.col("tool_id") != F.col("_t1"))
                    .groupBy("new_name").agg(F.min("_first").alias("_s2")))
    firsts = best.join(second, "new_name", "left").withColumnRenamed("new_name", "_cname")
    e = e.join(firsts, e.new_name == firsts._cname, "left")
    other_first = F.when(F.col("tool_id") == F.col("_t1"), F.col("_s2")).otherwise(F.col("_s1"))
    claimed = other_first < F.col("seq")
    e = e.withColumn("_clash", F.coalesce(held_by_other, F.lit(False)) | F.coalesce(claimed, F.lit(False)))
    last_ok = (e.where(F.col("_known") & ~F.col("_clash")).groupBy("tool_id")
                .agg(F.max("seq").alias("_last_ok")).withColumnRenamed("tool_id", "_lt"))
    e = e.join(last_ok, e.tool_id == last_ok._lt, "left")
    outcome = (F.when(~F.col("_known"), "unknown_item").when(F.col("_clash"), "name_clash")
                .when(F.col("seq") == F.col("_last_ok"), "applied").otherwise("superseded"))
    result = e.select("seq", "tool_id", outcome.alias("outcome"), "new_name", "category", "quantity")

    applied = result.where(F.col("outcome") == "applied").select(
        F.col("tool_id").alias("_etid"), F.col("new_name").alias("_ename"),
        F.col("category").alias("_ecat"), F.col("quantity").alias("_eqty"))
    j = tools.join(applied, tools.id == applied._etid, "left")
    hit = F.col("_etid").isNotNull()
    repl = {"name": "_ename", "category": "_ecat", "quantity": "_eqty"}
    updated = j.select(*[F.when(hit, F.col(repl[c])).otherwise(F.col(c)).alias(c) if c in repl else F.col(c)
                         for c in tools.columns])
    return result, updated


def delete_items(tools: DataFrame, ledger: DataFrame, deletes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove items; remove their ledger rows only where some request asks for history deletion.

    Returns (per-id report, new catalog, new ledger). Items deleted without history
    leave their ledger rows behind as orphans, as the shop wants.
    """
    d = deletes.groupBy("tool_id").agg(F.bool_or("delete_history").alias("history_deleted"))
    ids = tools.select(F.col("id").alias("_tid")).distinct()
    purge = d.where(F.col("history_deleted")).select(F.col("tool_id").alias("_ptid"))
    removed = (ledger.join(purge, ledger.tool_id == purge._ptid, "left_semi")
                     .groupBy("tool_id").agg(F.count(F.lit(1)).alias("_n"))
                     .withColumnRenamed("tool_id", "_rtid"))
    report = (d.join(ids, d.tool_id == ids._tid, "left").join(removed, d.tool_id == removed._rtid, "left")
               .select("tool_id", F.col("_tid").isNotNull().alias("existed"), "history_deleted",
                       F.when(F.col("history_deleted"), F.coalesce(F.col("_n"), F.lit(0)))
                        .otherwise(F.lit(0)).cast("long").alias("ledger_rows_removed")))
    gone = d.select(F.col("tool_id").alias("_dtid"))
    new_tools = tools.join(gone, tools.id == gone._dtid, "left_anti")
    new_ledger = ledger.join(purge, ledger.tool_id == purge._ptid, "left_anti")
    return report, new_tools, new_ledger


# ---------------------------------------------------------------- photos on items

def with_photos(items: DataFrame, photos: DataFrame) -> DataFrame:
    """The full catalog: ``items`` with the photos that are stored under their ids.

    Rows without a photo stay out of the join. Where an id is repeated, one of its
    photo rows serves all of them; an item without an id has no photos.
    """
    stored = (photos.where(" OR ".join(f"{c} IS NOT NULL" for c in PHOTO_COLS))
                    .select(F.col("id").alias("_pid"), *PHOTO_COLS).dropDuplicates(["_pid"]))
    return items.select(*ITEM_COLS).join(stored, F.col("id") == F.col("_pid"), "left").select(*ITEM_COLS, *PHOTO_COLS)


#: Rows that a join sends to all tasks at most. Beyond that, both sides are shuffled.
MOST_SENT = 100_000


def _sent_if_few(rows: DataFrame) -> DataFrame:
    """``rows``, computed once, and marked for broadcast if they are few.

    The other side of a join, photos included, then stays where it is read.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.limit(MOST_SENT + 1).count() <= MOST_SENT else rows


def attach_photos(tools: DataFrame, renditions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store rendition pairs on their items; returns (per-item report, new catalog).

    ``renditions`` has (tool_id, image_full, image_thumb, modificationTime, path), no path twice.
    A pair with an empty or missing side is a failed upload and changes nothing.
    Per item the latest upload (modificationTime, then path) wins; unknown ids are
    ignored. The winners are picked without their photos.
    """
    good = renditions.where((F.length("image_full") > 0) & (F.length("image_thumb") > 0))
    latest = good.groupBy("tool_id").agg(F.max(F.struct("modificationTime", "path"))["path"].alias("_path"))
    others = [c for c in tools.columns if c not in PHOTO_COLS]
    chosen = _sent_if_few(tools.select(*others).join(latest, F.col("id") == F.col("tool_id")).select(*others, "_path"))
    updated = good.select("tool_id", "path", *PHOTO_COLS).join(
        chosen, (F.col("tool_id") == F.col("id")) & (F.col("path") == F.col("_path")))
    report = updated.select("id", F.col("path").alias("source_path"),
                            F.length("image_full").cast("long").alias("full_length"))
    same = tools.join(chosen.select(F.col("id").alias("_cid")), F.col("id") == F.col("_cid"), "left_anti")
    return report, same.unionByName(updated.select(*tools.columns))


def clear_photos(tools: DataFrame, ids: DataFrame) -> DataFrame:
    """The catalog with both photos set to NULL for the listed ``tool_id`` values."""
    listed = _sent_if_few(ids.select(F.col("tool_id").alias("_ctid")).distinct())
    j = tools.join(listed, tools.id == listed._ctid, "left")
    hit = F.col("_ctid").isNotNull()
    return j.select(*[F.when(hit, _lit_null(T.BinaryType())).otherwise(F.col(c)).alias(c)
                      if c in ("image_full", "image_thumb") else F.col(c) for c in tools.columns])


# ---------------------------------------------------------------- roster and notes

def users_to_add(users: DataFrame, new: DataFrame) -> DataFrame:
    """(name, pin, first_seq) of names to insert; the first write of a name wins.

    ``new`` has (seq, name, pin). Both fields are stripped, a missing pin becomes ''
    and blank names are dropped; names already on the roster are skipped.
    """
    cand = new.select("seq", strip_ws("name").alias("name"), F.coalesce(strip_ws("pin"), F.lit("")).alias("pin"))
    cand = cand.where(F.length("name") > 0)
    first = (cand.groupBy("name").agg(F.min_by(F.struct("seq", "pin"), "seq").alias("_f"))
                 .select("name", F.col("_f.pin").alias("pin"), F.col("_f.seq").alias("first_seq")))
    known = users.where(F.col("name").isNotNull()).select(F.col("name").alias("_uname"))
    return first.join(known, first.name == known._uname, "left_anti")


def with_added_users(users: DataFrame, added: DataFrame, new_id_floor: int) -> DataFrame:
    """The roster plus ``added`` rows, with ids above ``new_id_floor`` in first_seq order."""
    numbered = number_rows(added, ["first_seq"], name="id", start=new_id_floor)
    return users.unionByName(numbered.select("id", "name", "pin"))


def delete_users(users: DataFrame, names: DataFrame) -> DataFrame:
    """Remove roster rows whose name equals a listed name exactly (case and spaces count)."""
    gone = names.select(F.col("name").alias("_dname")).where(F.col("_dname").isNotNull()).distinct()
    return users.join(gone, users.name == gone._dname, "left_anti")


def append_notes(entries: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Shape note submissions (seq, which, user_name, entry) into log rows stamped ``now``.

    ``which == 'extra'`` picks the extra-material log and any other value the bags
    log. Entries are stripped; blank ones are returned separately as rejects.
    """
    shaped = entries.select("seq", F.when(F.col("which") == "extra", "extra").otherwise("bags").alias("log"),
                            "user_name", strip_ws("entry").alias("entry"),
                            F.lit(now).cast("timestamp").alias("ts"))
    ok = F.coalesce(F.length("entry") > 0, F.lit(False))
    return shaped.where(ok), shaped.where(~ok)


def notes_with_ids(appended: DataFrame, new_id_floor: int) -> DataFrame:
    """Appended note rows in the notes layout, ids above ``new_id_floor`` in seq order."""
    numbered = number_rows(appended, ["seq"], name="id", start=new_id_floor)
    return numbered.select("id", "log", "user_name", "entry", "ts")


# ---------------------------------------------------------------- layout and keys

def apply_defaults(rows: DataFrame, spec: TableSpec, now: dt.datetime | None = None) -> DataFrame:
    """Shape partial rows to ``spec``: omitted columns get their default, given NULLs stay.

    Columns that default to the time of insert get ``now``, by default the time at which
    the query starts.
    """
    time = F.current_timestamp() if now is None else F.lit(now)
    cols = []
    for field in spec.schema.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            default = spec.defaults.get(field.name)
            cols.append((time if default == NOW else F.lit(default)).cast(field.dataType).alias(field.name))
    extra = [c for c in rows.columns if c not in spec.schema.fieldNames()]
    return rows.select(*extra, *cols)


def evolve_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add the columns of ``schema`` that ``df`` lacks, as NULL, in schema order.

    Columns already present are kept as they are, so evolving a current table is a
    no-op (the law the catalog loader relies on).
    """
    present = set(df.columns)
    cols = [F.col(f.name) if f.name in present else _lit_null(f.dataType).alias(f.name) for f in schema.fields]
    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*cols, *extra)


def assign_ids(rows: DataFrame, start: int, order: list[Column | str], name: str = "new_id") -> DataFrame:
    """Give rows increasing ids ``start + 1, ...`` in ``order`` (which must be total)."""
    return number_rows(rows, order, name=name, start=start)


def seed_table(existing: DataFrame, seed: DataFrame, key: str | None = None) -> DataFrame:
    """Rows of ``seed`` to add to a table, each with a new UUID.

    With a ``key``, rows whose key the table already holds are skipped; without one, all are added.
    ``uuid()`` is non-deterministic, so callers write the result once and read it
    back rather than recomputing it.
    """
    if key is None:
        return seed.withColumn("id", F.expr("uuid()"))
    have = existing.select(F.col(key).alias("_have")).where(F.col("_have").isNotNull())
    fresh = seed.where(F.col(key).isNotNull()).dropDuplicates([key])
    return fresh.join(have, fresh[key] == have._have, "left_anti").withColumn("id", F.expr("uuid()"))


def set_null_on_delete(child: DataFrame, deleted: DataFrame, fk: str, parent_key: str = "id") -> DataFrame:
    """``child`` with ``fk`` cleared where it references a deleted parent (ON DELETE SET NULL)."""
    gone = deleted.select(F.col(parent_key).alias("_gone")).distinct()
    j = child.join(gone, child[fk] == gone._gone, "left")
    return j.select(*[F.when(F.col("_gone").isNotNull(), _lit_null(child.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                      if c == fk else F.col(c) for c in child.columns])


def cascade_delete(child: DataFrame, deleted_ids: DataFrame, fk: str) -> tuple[DataFrame, DataFrame]:
    """(removed rows, kept rows) of ``child`` under ON DELETE CASCADE for ``deleted_ids.tool_id``."""
    gone = deleted_ids.select(F.col("tool_id").alias("_gone")).distinct()
    return (child.join(gone, child[fk] == gone._gone, "left_semi"),
            child.join(gone, child[fk] == gone._gone, "left_anti"))


# ---------------------------------------------------------------- keyed merge

def merge_by_key(spark: SparkSession, table_path: str, increment: DataFrame, key: str,
                 partition_col: str, staging_path: str, keys_may_move: bool = True) -> bool:
    """Upsert ``increment`` into a parquet table partitioned by ``partition_col``.

    Only partitions that hold an incoming key or receive a row are rewritten, with
    dynamic partition overwrite. New contents are staged first, because a job must
    never overwrite files it is still reading. Returns False (and writes nothing)
    when every incoming row is already present exactly, so a rerun is a no-op.
    Writes are range-partitioned on (partition, key) so each partition gets a few
    well-filled files rather than one file per task.

    With ``keys_may_move`` (the default) an incoming row may land in another
    partition than its stored version, so existing keys are looked up across the
    whole table (key column only). When a key never changes partition (an
    append-only ledger keeps each row's time), pass False: only the increment's
    partitions are read, and Spark prunes the others at run time.

    A merge that stopped while it replaced partitions is finished from its staged copy by the
    next one with the same ``staging_path``, so no partition is lost.
    """
    for name in _unfinished_stages(spark, staging_path):
        _replace_partitions(spark, table_path, f"{staging_path}/{name}", partition_col)
    current = spark.read.parquet(table_path)
    inc = saved(increment.dropDuplicates([key]).select(*current.columns), "merge-increment")
    if not keys_may_move:
        # The increment's partition values (its days) are few: read them as scalars
        # so the table scan is pruned to those partitions when the plan is made.
        values = [r[0] for r in inc.select(partition_col).distinct().collect()]
        keep = F.col(partition_col).isin([v for v in values if v is not None])
        if any(v is None for v in values):
            keep = keep | F.col(partition_col).isNull()
        current = current.where(keep)
    same = reduce(lambda a, b: a & b, [inc[c].eqNullSafe(current[c]) for c in current.columns], inc[key] == current[key])
    changed = saved(inc.join(current, same, "left_anti"), "merge-changes")
    if changed.isEmpty():
        return False
    # Mostly few stored rows are replaced: once their keys are known, the others needn't be shuffled to be kept.
    replaced = saved(current.select(key, partition_col).join(changed.select(key), key, "left_semi"), "merge-replaced")
    touched = changed.select(partition_col).union(replaced.select(partition_col)).distinct()
    kept = (current.join(touched, current[partition_col].eqNullSafe(touched[partition_col]), "left_semi")
                   .join(replaced.select(key), key, "left_anti"))
    rows = kept.unionByName(changed)
    stage = f"{staging_path}/{uuid.uuid4().hex}"
    write_partitioned(rows, stage, partition_col, key)
    _replace_partitions(spark, table_path, stage, partition_col)
    return True


def _unfinished_stages(spark: SparkSession, staging_path: str) -> list[str]:
    """Names of staged copies that were written whole but not marked as moved into their table."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(staging_path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = {status.getPath().getName() for status in files.listStatus(folder)}
    path = spark._jvm.org.apache.hadoop.fs.Path
    return [name for name in sorted(found) if not name.endswith("-moved") and f"{name}-moved" not in found
            and files.exists(path(f"{staging_path}/{name}/_SUCCESS"))]


def _replace_partitions(spark: SparkSession, table_path: str, stage: str, partition_col: str) -> None:
    """Put the staged partitions in place of those of the table, then mark the stage as moved."""
    schema = spark.read.parquet(table_path).schema
    (spark.read.schema(schema).parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy(partition_col).parquet(table_path))
    spark.range(1).write.parquet(f"{stage}-moved")


def write_partitioned(df: DataFrame, path: str, partition_col: str, key: str, mode: str = "errorifexists") -> None:
    """Write ``df`` partitioned by ``partition_col`` with few, well-filled files per partition."""
    (df.repartitionByRange(F.col(partition_col).asc_nulls_first(), F.col(key))
       .write.mode(mode).partitionBy(partition_col).parquet(path))


def clean_text(rows: DataFrame, column: str, cleaned: str = "entry_clean") -> DataFrame:
    """Add the stripped text and ``kept`` (non-NULL, non-empty after stripping).

    Only outer whitespace goes; inner whitespace and case stay, so cleaning twice
    equals cleaning once.
    """
    c = strip_ws(column)
    return rows.withColumn(cleaned, c).withColumn("kept", F.coalesce(F.length(cleaned) > 0, F.lit(False)))
