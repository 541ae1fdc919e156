"""The fixed lending category list and how each category is routed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The eleven lending categories, in display order (position 0 first).
CATEGORY_NAMES = [
    "Power Tools", "Hand Tools", "Ladders", "Extension Cords", "Masking & Protection",
    "Batteries", "Blankets & Drop Cloths", "Extra Material", "Bags / Accessories",
    "Vacuums / Fans", "Uncommon Tools",
]

#: Categories that are free-text logs rather than stock, and the log each one feeds.
LOG_OF_CATEGORY = {"Extra Material": "extra", "Bags / Accessories": "bags"}


def category_position(col: Column | str) -> Column:
    """0-based display position of an exactly matching category name, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    pos = F.array_position(F.array(*[F.lit(n) for n in CATEGORY_NAMES]), c)
    return F.when(pos > 0, (pos - 1).cast("int"))


def category_kind(col: Column | str) -> Column:
    """'extra' or 'bags' for the two log categories, 'stock' for everything else."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit("stock")
    for name, log in LOG_OF_CATEGORY.items():
        expr = F.when(c == name, log).otherwise(expr)
    return F.coalesce(expr, F.lit("stock"))
