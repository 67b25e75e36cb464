"""Zone-free time arithmetic on ``timestamp_ntz`` columns.

Casting a zone-free timestamp to a zoned one goes through the session time
zone, and a daylight-saving change would then stretch or shrink a day. These
helpers work on calendar fields only, so results never depend on the zone of
the session or the machine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(c: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a ``timestamp_ntz``, as a double."""
    return (
        F.unix_date(F.to_date(c)).cast("double") * 86400.0
        + F.hour(c) * 3600.0
        + F.minute(c) * 60.0
        + F.extract(F.lit("SECOND"), c).cast("double")
    )


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in minutes, as a double."""
    return (epoch_seconds(end) - epoch_seconds(start)) / 60.0


def minus_minutes(c: Column, minutes: Column) -> Column:
    """``c`` moved back by a (possibly fractional) number of minutes."""
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (minutes * 60.0).cast("decimal(18,6)"))
