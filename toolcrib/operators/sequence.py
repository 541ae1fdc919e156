"""Ordered work that survives skew and never funnels rows through one task.

``Window.orderBy`` without ``partitionBy`` moves every row into one partition, and
``partitionBy(key)`` puts a hot key's rows into one task. Instead we range-partition
on (keys, order): Spark samples the data and splits even a single hot key across
many partitions ("chunks"). Each row's place inside its chunk comes from
``monotonically_increasing_id`` (chunk index in the upper bits, position in the
lower 33), materialised once with ``checkpoint()`` so a recomputation cannot move
it. Small per-(chunk, key) summaries then stitch the chunks together.

* ``number_rows``: dense 1, 2, ... per key (new ids, ranks, request order).
* ``neighbour_rows``: the previous or next row of the same key (lag / lead).
* ``floored_running_count``: a +1/-1 counter that never goes below zero.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from toolcrib.session import ensure_checkpoint_dir

_POS_BITS = 33
#: Rows of a chunk when there are many, so that chunks grow in number and not in size.
CHUNK_ROWS = 500_000
#: Up to so many chunks' rows, the session's number of shuffle partitions decides.
FEW_CHUNKS = 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def chunked(df: DataFrame, order: list[Column | str], keys: list[str]) -> DataFrame:
    """``df`` range-partitioned and sorted by (keys, order), tagged with _pid and _pos.

    The result is checkpointed to the shared checkpoint folder, which fixes the
    tags and cuts the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + [_col(c) for c in order]
    # Range partitioning samples its input before shuffling it, and the eager
    # checkpoint computes once and writes in a second job: two short-lived caches
    # let each of those passes reuse the previous one instead of recomputing.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    chunks = source.count() // CHUNK_ROWS
    staged = (source.repartitionByRange(*[chunks] * (chunks > FEW_CHUNKS), *sort_cols)
                    .sortWithinPartitions(*sort_cols)
                    .withColumn("_mono", F.monotonically_increasing_id())
                    .persist(StorageLevel.MEMORY_AND_DISK))
    tagged = staged.checkpoint()
    staged.unpersist()
    source.unpersist()
    return (tagged.withColumn("_pid", F.shiftright("_mono", _POS_BITS))
                  .withColumn("_pos", F.col("_mono").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
                  .drop("_mono"))


def _join_on_chunk(tagged: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Attach per-(chunk, key) columns; one row per partition is safe to broadcast."""
    renamed = summary.select("_pid", *[F.col(k).alias(f"_k_{k}") for k in keys],
                             *[c for c in summary.columns if c != "_pid" and c not in keys])
    if not keys:
        renamed = F.broadcast(renamed)
    cond = tagged["_pid"] == renamed["_pid"]
    for k in keys:
        cond = cond & tagged[k].eqNullSafe(renamed[f"_k_{k}"])
    return tagged.join(renamed, cond, "inner").drop(renamed["_pid"]).drop(*[f"_k_{k}" for k in keys])


def number_rows(df: DataFrame, order: list[Column | str], keys: list[str] | None = None,
                name: str = "rank", start: int = 0) -> DataFrame:
    """Add ``name`` = start + 1, 2, ... in ``order`` (ascending), restarting per ``keys``.

    ``order`` must make the order total (end it with a unique column) so the
    numbering is reproducible.
    """
    keys = list(keys or [])
    tagged = chunked(df, order, keys)
    counts = tagged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = _join_on_chunk(tagged, offsets, keys)
    rank = F.col("_off") + F.col("_pos") - F.col("_first") + 1 + F.lit(start)
    return out.select(*[F.col(c) for c in df.columns], rank.cast("long").alias(name))


def neighbour_rows(df: DataFrame, key: str, order: list[Column | str], cols: list[str],
                   direction: str = "next", prefix: str | None = None) -> DataFrame:
    """Add the ``cols`` of the next (or previous) row of the same ``key`` in ``order``.

    Inside each chunk a window over (chunk, key) finds the neighbour; a chunk holds
    a slice of one key's rows at most, so a hot key's work is spread over its chunks.
    Only the edge row of each (chunk, key) group can have its neighbour in another
    chunk: a small table of group edges (one row per chunk and key) supplies it, and
    only those edge rows are joined. Rows with no neighbour get NULLs;
    ``_has_<prefix>`` tells a missing row from NULL values.
    """
    prefix = prefix if prefix is not None else f"{direction}_"
    has = f"_has_{prefix}"
    nxt = direction == "next"
    tagged = chunked(df, order, [key])
    w = Window.partitionBy("_pid", key).orderBy("_pos")
    shift = F.lead if nxt else F.lag
    local = tagged.select(*df.columns, "_pid", "_pos", shift(F.lit(True)).over(w).alias(has),
                          *[shift(c).over(w).alias(prefix + c) for c in cols])
    # Edge rows: the first (for "next", the neighbour of the previous chunk's last
    # row) and last row of every (chunk, key) group.
    edge_pick = F.min_by if nxt else F.max_by
    edges = (tagged.groupBy("_pid", key)
                   .agg(edge_pick(F.struct(*cols), "_pos").alias("_edge")))
    link = Window.partitionBy(key).orderBy("_pid")
    neighbour = F.lead if nxt else F.lag
    links = edges.select(F.col(key).alias("_lkey"), F.col("_pid").alias("_lpid"),
                         neighbour("_edge").over(link).alias("_other"))
    inner = local.where(F.col(has).isNotNull())
    outer = local.where(F.col(has).isNull()).drop(has, *[prefix + c for c in cols])
    outer = (outer.join(links, (outer[key] == links["_lkey"]) & (outer["_pid"] == links["_lpid"]), "left")
                  .select(*df.columns, "_pid", "_pos", F.col("_other").isNotNull().alias(has),
                          *[F.col(f"_other.{c}").alias(prefix + c) for c in cols]))
    return (inner.withColumn(has, F.lit(True)).unionByName(outer)
                 .drop("_pid", "_pos"))


def floored_running_count(df: DataFrame, key: str, order: list[Column | str], step: str,
                          name: str = "out_after") -> DataFrame:
    """Add ``name``: per key, start at 0, add each row's step, never below zero.

    With s the running sum of steps, the floored value is s - least(0, min prefix s)
    (Lindley's recursion). Each chunk computes local running sums; a small table of
    chunk totals and minima supplies each chunk's offset and the lowest prefix sum
    before it, so no task ever holds more than one chunk of a key.
    """
    tagged = chunked(df, order, [key])
    local = Window.partitionBy("_pid", key).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    scanned = (tagged.withColumn("_ls", F.sum(step).over(local).cast("long"))
                     .withColumn("_lm", F.min("_ls").over(local)))
    chunks = scanned.groupBy("_pid", key).agg(F.sum(step).cast("long").alias("_tot"), F.min("_ls").alias("_cmin"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0)).cast("long"))
    chunks = chunks.withColumn("_pmin", F.min(F.col("_off") + F.col("_cmin")).over(before))
    out = _join_on_chunk(scanned, chunks.select("_pid", key, "_off", "_pmin"), [key])
    s = F.col("_off") + F.col("_ls")
    low = F.least(F.coalesce(F.col("_pmin"), F.lit(0)), F.col("_off") + F.col("_lm"), F.lit(0))
    return out.select(*[F.col(c) for c in df.columns], (s - low).alias(name))


def floored_final_count(df: DataFrame, key: str, order: list[Column | str], step: str,
                        name: str = "final") -> DataFrame:
    """(key, name): the floored counter after each key's last row, from chunk summaries only."""
    tagged = chunked(df, order, [key])
    local = Window.partitionBy("_pid", key).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    chunks = (tagged.withColumn("_ls", F.sum(step).over(local).cast("long"))
                    .groupBy("_pid", key).agg(F.sum(step).cast("long").alias("_tot"), F.min("_ls").alias("_cmin")))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0)).cast("long"))
    agg = chunks.groupBy(key).agg(F.sum("_tot").alias("_total"), F.min(F.col("_off") + F.col("_cmin")).alias("_low"))
    return agg.select(key, (F.col("_total") - F.least(F.lit(0), F.col("_low"))).cast("long").alias(name))


def _counter_chunks(df: DataFrame, key: str, order: list[Column | str], step: str) -> tuple[DataFrame, DataFrame]:
    """Rows with their chunk's running sum ``_ls``, and per ``_part`` (chunk and key) what came before the chunk.

    ``_lm`` is the lowest running sum at the -1 steps before the row in its chunk. Of all
    earlier chunks of the key, ``_off`` is the sum and ``_pmin`` the lowest running sum at a -1.
    Rows are dealt by ``_part`` once, to as many tasks as there are chunks.
    """
    tagged = chunked(df, order, [key])
    dealt = (tagged.select(*df.columns, "_pos", F.struct("_pid", F.col(key).alias("_key")).alias("_part"))
             .repartition(tagged.rdd.getNumPartitions(), "_part"))
    rows = Window.partitionBy("_part").orderBy("_pos")
    summed = dealt.withColumn("_ls", F.sum(step).over(rows.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
    scanned = summed.withColumn("_lm", F.min(F.when(F.col(step) < 0, F.col("_ls"))).over(
        rows.rowsBetween(Window.unboundedPreceding, -1)))
    up = F.col(step) > 0
    chunks = scanned.groupBy("_part").agg(
        F.sum(step).cast("long").alias("_tot"), F.min(F.when(F.col(step) < 0, F.col("_ls"))).alias("_cmin"),
        F.max(F.when(up, F.col("_ls"))).alias("_cmax"), F.max(F.when(up, F.col("_ls") - F.col("_lm"))).alias("_rise"))
    before = Window.partitionBy("_part._key").orderBy("_part._pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0)).cast("long"))
    return scanned, chunks.withColumn("_pmin", F.min(F.col("_off") + F.col("_cmin")).over(before))


def counter_effects(df: DataFrame, key: str, order: list[Column | str], step: str) -> DataFrame:
    """Per key, what its steps do to a counter from any start: a replay in four numbers.

    A +1 step adds one; a -1 step takes one away, but leaves no less than zero. From ``start``,
    the counter ends at the greater of ``start + shift`` and ``least``. Its highest value right
    after a +1 is the greater of ``start + peak_shift`` and ``peak_least``. A number that nothing
    sets is NULL, which ``greatest`` ignores. Chunks are summed up where they lie, so an item with
    a third of all rows is shared by many tasks.
    """
    _, chunks = _counter_chunks(df, key, order, step)
    low = F.min(F.col("_off") + F.col("_cmin"))
    return chunks.groupBy(F.col("_part._key").alias(key)).agg(
        F.sum("_tot").alias("shift"), (F.sum("_tot") - low).alias("least"),
        F.max(F.col("_off") + F.col("_cmax")).alias("peak_shift"),
        F.max(F.greatest("_rise", F.col("_off") + F.col("_cmax") - F.col("_pmin"))).alias("peak_least"))


def counter_changes(df: DataFrame, key: str, order: list[Column | str], step: str) -> DataFrame:
    """Add ``before`` and ``after``: each key's counter around each row, from zero and never below it."""
    scanned, chunks = _counter_chunks(df, key, order, step)
    start = F.col("_off") + F.greatest(F.lit(0), -F.col("_pmin"))
    out = scanned.join(chunks.select("_part", start.alias("_start")), "_part")
    before = F.col("_ls") - F.col(step) + F.greatest("_start", -F.col("_lm"))
    return out.select(*df.columns, before.cast("long").alias("before"),
                      F.greatest(before + F.col(step), F.lit(0)).cast("long").alias("after"))


def running_sums(df: DataFrame, keys: list[str], order: list[Column | str], sums: dict[str, str]) -> DataFrame:
    """Add, for each ``name: column`` of ``sums``, the column's sum up to and with each row of its ``keys``, in ``order``.

    Chunks are added up where they lie; only their totals meet, so a large key is shared by many tasks.
    """
    tagged = chunked(df, order, keys)
    rows = Window.partitionBy("_pid", *keys).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    totals = tagged.groupBy("_pid", *keys).agg(*[F.sum(c).alias(f"_t_{name}") for name, c in sums.items()])
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *keys, *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums])
    local = tagged.select("*", *[F.sum(c).over(rows).alias(f"_l_{name}") for name, c in sums.items()])
    return _join_on_chunk(local, offsets, keys).select(
        *df.columns, *[(F.col(f"_l_{name}") + F.col(f"_o_{name}")).cast("long").alias(name) for name in sums])
