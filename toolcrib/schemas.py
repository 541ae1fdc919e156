"""Declared schemas and table specs.

Tables are read with these schemas rather than inferred ones, so a drifted file
fails loudly instead of silently changing types. Each spec also records the keys,
row rules, defaults and foreign keys that the integrity and change jobs enforce.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L, I, S, B, TS, BIN = (T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(),
                       T.TimestampType(), T.BinaryType())


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


TOOLS = _schema(("id", L), ("name", S), ("category", S), ("quantity", I), ("current_out", I),
                ("image_full", BIN), ("image_thumb", BIN))
#: The catalog's photos, and its other columns. Photos are large, so most jobs leave them on disk.
PHOTO_COLS = ["image_full", "image_thumb"]
ITEM_COLS = [c for c in TOOLS.fieldNames() if c not in PHOTO_COLS]
USERS = _schema(("id", L), ("name", S), ("pin", S))
LEDGER = _schema(("id", L), ("tool_id", L), ("user_name", S), ("action", S), ("ts", TS))
REQUESTS = _schema(("id", L), ("tool_id", L), ("user_name", S), ("action", S), ("is_admin", B),
                   ("ts", TS))
NOTES = _schema(("id", L), ("log", S), ("user_name", S), ("entry", S), ("ts", TS))
TOOL_UPSERTS = _schema(("seq", L), ("name", S), ("category", S), ("quantity", I))
TOOL_EDITS = _schema(("seq", L), ("tool_id", L), ("name", S), ("category", S), ("quantity", I))
TOOL_DELETES = _schema(("tool_id", L), ("delete_history", B))
PHOTOS = _schema(("path", S), ("modificationTime", TS), ("length", L), ("content", BIN))
SUPPLIES = _schema(("id", S), ("name", S), ("category_id", S), ("quantity", I),
                   ("reorder_threshold", I), ("location", S), ("notes", S), ("created_at", TS))
CATEGORIES = _schema(("id", S), ("name", S))
LEGACY_LINES = _schema(("source", S), ("line_no", I), ("line", S))

#: Default of a column that gets the time of its insert.
NOW = "now"

#: Result of applying lending requests: the request plus what happened to it.
OUTCOMES = _schema(("id", L), ("tool_id", L), ("user_name", S), ("action", S), ("is_admin", B),
                   ("ts", TS), ("outcome", S), ("out_after", I), ("holder_after", S))

TABLE_SCHEMAS = {
    "tools": TOOLS, "users": USERS, "ledger": LEDGER, "requests": REQUESTS, "notes": NOTES,
    "tool_upserts": TOOL_UPSERTS, "tool_edits": TOOL_EDITS, "tool_deletes": TOOL_DELETES,
    "photos": PHOTOS, "supplies": SUPPLIES, "categories": CATEGORIES,
    "legacy_lines": LEGACY_LINES,
}


@dataclass(frozen=True)
class Rule:
    """A row rule. ``condition`` is a SQL predicate that holds for a valid row.

    As with a database CHECK constraint, a row whose condition is NULL passes.
    """
    name: str
    condition: str


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    on_delete: str  # "cascade" or "set_null"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: str | None = None
    unique: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    defaults: dict = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()


SPECS = {
    "tools": TableSpec(
        "tools", TOOLS, primary_key="id", unique=("name",),
        rules=(Rule("quantity_nonnegative", "quantity >= 0"),),
        defaults={"quantity": 0, "current_out": 0, "image_full": None, "image_thumb": None}),
    "users": TableSpec("users", USERS, primary_key="id", unique=("name",)),
    "ledger": TableSpec(
        "ledger", LEDGER, primary_key="id",
        rules=(Rule("action_domain", "action IN ('check_out', 'check_in')"),), defaults={"ts": NOW},
        foreign_keys=(ForeignKey("tool_id", "tools", "id", "cascade"),)),
    "notes": TableSpec("notes", NOTES, primary_key="id", defaults={"ts": NOW}),
    "requests": TableSpec("requests", REQUESTS, primary_key="id"),
    "supplies": TableSpec(
        "supplies", SUPPLIES, primary_key="id",
        rules=(Rule("not_null_name", "name IS NOT NULL"),
               Rule("not_null_quantity", "quantity IS NOT NULL"),
               Rule("not_null_reorder_threshold", "reorder_threshold IS NOT NULL")),
        defaults={"quantity": 0, "reorder_threshold": 0, "created_at": NOW},
        foreign_keys=(ForeignKey("category_id", "categories", "id", "set_null"),)),
    "categories": TableSpec("categories", CATEGORIES, primary_key="id", unique=("name",)),
}


#: The second schema: UUID keys, and categories and users as tables of their own.
EXTENDED_SPECS = {
    "users": TableSpec(
        "users", _schema(("id", S), ("full_name", S), ("email", S), ("role", S), ("created_at", TS)),
        primary_key="id", unique=("email",), defaults={"role": "user", "created_at": NOW},
        rules=(Rule("not_null_full_name", "full_name IS NOT NULL"), Rule("role_domain", "role IN ('admin', 'user')"))),
    "categories": TableSpec(
        "categories", CATEGORIES, primary_key="id", unique=("name",), rules=(Rule("not_null_name", "name IS NOT NULL"),)),
    "tools": TableSpec(
        "tools", _schema(("id", S), ("name", S), ("category_id", S), ("quantity", I), ("current_out", I),
                         ("location", S), ("condition", S), ("notes", S), ("created_at", TS)),
        primary_key="id", defaults={"quantity": 1, "current_out": 0, "created_at": NOW},
        rules=(Rule("not_null_name", "name IS NOT NULL"), Rule("not_null_quantity", "quantity IS NOT NULL"),
               Rule("not_null_current_out", "current_out IS NOT NULL")),
        foreign_keys=(ForeignKey("category_id", "categories", "id", "set_null"),)),
    "transactions": TableSpec(
        "transactions", _schema(("id", S), ("tool_id", S), ("user_id", S), ("user_name", S), ("action", S),
                                ("note", S), ("ts", TS)),
        primary_key="id", defaults={"ts": NOW},
        rules=(Rule("not_null_action", "action IS NOT NULL"),
               Rule("action_domain", "action IN ('check_out', 'check_in')")),
        foreign_keys=(ForeignKey("tool_id", "tools", "id", "cascade"), ForeignKey("user_id", "users", "id", "set_null"))),
}
