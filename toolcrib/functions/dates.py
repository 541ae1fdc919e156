"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone is.

    ``to_date`` renders in the session zone; shifting the instant by the session
    zone's offset first makes that rendering the UTC wall clock.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))
