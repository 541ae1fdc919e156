"""Importers for the old system's CSV exports, delivered as one row per text line.

``legacy_lines(source, line_no, line)`` holds every line of every exported file;
``source`` is ``<export folder>/<file>``. A file is recognised by its name (and
whether it sits in a ``data/`` folder); its layout is fixed per file, read by
position because header spellings vary. Spark's own CSV parser splits the lines, so
a million export files parse in parallel with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from toolcrib.functions.text import strip_ws
from toolcrib.operators.custody import CHECK_IN, CHECK_OUT

#: Fields that any layout reads; further ones are ignored.
N_FIELDS = 8
#: Doubled quotes stand for one, as spreadsheets write them. Only a missing field is NULL, an empty one is ''.
_CSV = {"escape": '"', "nullValue": "\u0000"}

#: Files of each layout: (file name, whether it sits in a data/ folder).
ITEM_FILES = {("inventory.csv", False): "inventory", ("tools.csv", False): "tools_wide",
              ("tools.csv", True): "data_tools"}
LEDGER_FILES = {("transactions.csv", False): "transactions", ("transactions.csv", True): "data_transactions",
                ("logs.csv", False): "logs"}
ROSTER_FILES = {("users.csv", False): "users", ("roster.csv", True): "roster"}
NOTE_FILES = {("extra_material.csv", False): "extra_material", ("bags_accessories.csv", False): "bags_accessories",
              ("text_logs.csv", False): "text_logs"}

#: Timestamp shapes the old system wrote: date, space or 'T', seconds, optional
#: fraction and optional UTC offset.
_TS_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([+-]\d{2}:\d{2}|Z)?$"


def split_fields(line: Column) -> Column:
    """The first CSV fields of one line as texts, without a trailing CR; NULL where the line is shorter."""
    names = [f"f{i}" for i in range(N_FIELDS)]
    row = F.from_csv(F.regexp_replace(line, "\r$", ""), ", ".join(f"{n} STRING" for n in names), _CSV)
    return F.array(*[row[n] for n in names])


def file_kind(source: Column, layouts: dict) -> Column:
    """Layout name of a source path, NULL when it is none of ``layouts``."""
    name = F.substring_index(source, "/", -1)
    in_data = source.rlike(r"(^|/)data/[^/]*$")
    expr = None
    for (fname, data), kind in layouts.items():
        cond = (name == fname) & (in_data if data else ~in_data)
        expr = F.when(cond, kind) if expr is None else expr.when(cond, kind)
    return expr


def data_lines(lines: DataFrame, layouts: dict) -> DataFrame:
    """Non-header lines of the files in ``layouts`` with (source, line_no, kind, f)."""
    kind = file_kind(F.col("source"), layouts)
    return (lines.where(F.col("line_no") > 1)
                 .select("source", "line_no", kind.alias("kind"), split_fields(F.col("line")).alias("f"))
                 .where(F.col("kind").isNotNull()))


def field(i: int) -> Column:
    """The i-th field (0-based), trimmed; '' when the line is shorter."""
    return F.coalesce(strip_ws(F.get(F.col("f"), i)), F.lit(""))


def present(c: Column) -> Column:
    """A name or category is missing when empty or the filler '0'."""
    return F.when((c != "") & (c != "0"), c)


def whole_number(c: Column) -> Column:
    """'2' or '2.0' -> 2; anything that is not a whole number -> NULL."""
    d = c.try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast("int"))


def parse_ts(c: Column) -> Column:
    """Old-system timestamps; zoneless text is UTC, an offset applies. NULL if malformed."""
    zoned = F.when(c.rlike(r"([+-]\d{2}:\d{2}|Z)$"), c).otherwise(F.concat(c, F.lit("+00:00")))
    return F.when(c.rlike(_TS_SHAPE), F.try_to_timestamp(zoned))


# ------------------------------------------------------------------ items

def legacy_items(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(items, rejects): one catalog row per exact name from the three item layouts.

    Per name: prefer a row with a category, then the larger quantity (NULL
    smallest), then the smaller category.
    """
    rows = data_lines(lines, ITEM_FILES)
    wide_uses_left = F.col("kind") != "tools_wide"
    left = present(field(1)).isNotNull()
    is_left = wide_uses_left | left
    data = F.col("kind") == "data_tools"
    name = F.when(data, present(field(1))).when(is_left, present(field(1))).otherwise(present(field(4)))
    cat = F.when(data, present(field(2))).when(is_left, present(field(0))).otherwise(present(field(5)))
    qty = F.when(data, field(3)).when(is_left, field(2)).otherwise(field(6))
    parsed = rows.select("source", "line_no", name.alias("name"), cat.alias("category"),
                         whole_number(qty).alias("quantity"))
    rejects = parsed.where(F.col("name").isNull()).select("source", "line_no", F.lit("no_name").alias("reason"))
    w = Window.partitionBy("name").orderBy(F.col("category").isNull(), F.col("quantity").desc_nulls_last(),
                                           F.col("category").asc(), "source", "line_no")
    items = (parsed.where(F.col("name").isNotNull()).withColumn("_rn", F.row_number().over(w))
                   .where(F.col("_rn") == 1).select("name", "category", "quantity"))
    return items, rejects


# ------------------------------------------------------------------ ledger

def legacy_ledger(lines: DataFrame, tools: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ledger rows, rejects) from the three ledger layouts, names resolved to catalog ids.

    A line is kept when its time parses, its action is exactly check_out or
    check_in and its quantity is numerically 1; an unknown item name keeps the row
    with a NULL tool_id.
    """
    rows = data_lines(lines, LEDGER_FILES)
    k = F.col("kind")
    # Field positions: logs.csv is (ts, user, category, item, action, qty); both
    # transaction layouts are (ts, tool_id, tool_name, user, action[, qty, ...]).
    item = F.when(k == "logs", field(3)).otherwise(field(2))
    user = F.when(k == "logs", field(1)).otherwise(field(3))
    action = field(4)
    qty = F.when(k == "data_transactions", F.lit("1")).otherwise(field(5))
    parsed = rows.select("source", "line_no", item.alias("item"), user.alias("user_name"),
                         action.alias("action"), parse_ts(field(0)).alias("ts"),
                         F.coalesce(qty.try_cast("decimal(38,10)") == 1, F.lit(False)).alias("_qty_ok"))
    reason = (F.when(F.col("ts").isNull(), "bad_ts")
               .when(~F.col("action").isin(CHECK_OUT, CHECK_IN), "bad_action")
               .when(~F.col("_qty_ok"), "bad_qty"))
    parsed = parsed.withColumn("reason", reason)
    rejects = parsed.where(F.col("reason").isNotNull()).select("source", "line_no", "reason")
    names = (tools.where(F.col("name").isNotNull()).groupBy("name").agg(F.min("id").alias("tool_id"))
                  .withColumnRenamed("name", "_tname"))
    kept = parsed.where(F.col("reason").isNull())
    ledger = (kept.join(names, kept.item == names._tname, "left")
                  .select("source", "line_no", "tool_id", "user_name", "action", "ts"))
    return ledger, rejects


# ------------------------------------------------------------------ roster

def legacy_roster(lines: DataFrame) -> DataFrame:
    """One row per name from users.csv (pins) and data/roster.csv (active flags)."""
    rows = data_lines(lines, ROSTER_FILES)
    name = field(0)
    raw1 = F.coalesce(F.get(F.col("f"), 1), F.lit(""))
    users = rows.where(F.col("kind") == "users").select(name.alias("name"), raw1.alias("pin"))
    roster = rows.where(F.col("kind") == "roster").select(name.alias("name"), (field(1) == "1").alias("_on"))
    pins = users.where(F.col("name") != "").groupBy("name").agg(F.max("pin").alias("pin"))
    active = roster.where(F.col("name") != "").groupBy("name").agg(F.bool_or("_on").alias("active"))
    return pins.join(active, "name", "full").select("name", "pin", "active")


# ------------------------------------------------------------------ notes

def legacy_notes(lines: DataFrame) -> DataFrame:
    """Note rows from the two log files and the combined text log; blank entries dropped."""
    rows = data_lines(lines, NOTE_FILES)
    k = F.col("kind")
    text_log = k == "text_logs"
    log = (F.when(k == "extra_material", "extra").when(k == "bags_accessories", "bags")
            .when(F.get(F.col("f"), 2) == "Extra Material", "extra").otherwise("bags"))
    entry = strip_ws(F.get(F.col("f"), F.when(text_log, 3).otherwise(2)))
    user = F.get(F.col("f"), 1)
    ts_text = F.get(F.col("f"), 0)
    ts = F.when(ts_text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                F.try_to_timestamp(F.concat(ts_text, F.lit("+00:00"))))
    out = rows.select("source", "line_no", log.alias("log"), user.alias("user_name"), entry.alias("entry"),
                      ts.alias("ts"))
    return out.where(F.coalesce(F.length("entry") > 0, F.lit(False)))
