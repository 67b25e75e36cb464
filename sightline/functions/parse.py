"""Column parsers for text exported from spreadsheets and CSV files.

All of them are built-in Spark expressions (no Python UDF), so they run inside
whole-stage codegen and push no data through Python. Tolerant parsers turn
anything unparseable into NULL; the strict parser fails the job instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report time: month/day/year hour:minute, 1-2 digit month, day and hour,
# 4 digit year, 2 digit minute; any text after the minute is ignored.
REPORT_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})"
# Date with no time: month/day/year, nothing after it.
DATE_ONLY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
# ISO date and time to the minute: YYYY-MM-DD HH:MM, nothing after it.
ISO_MINUTE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})$"
# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction such as .5), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# An integer: optional sign, digits only.
INTEGER_PATTERN = r"^[+-]?\d+$"
# Not-a-number as spreadsheets and pandas write it.
NAN_PATTERN = r"^(?i)nan$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def _rolled_time(year: Column, month: Column, day: Column, hour: Column, minute: Column) -> Column:
    """1 January of ``year`` plus month-1 months, day-1 days, hours and minutes.

    Fields are range-checked (month 1-12, day 1-31, hour 0-24, minute 0-59);
    within those ranges a day past the month's end rolls into the next month
    and hour 24 into the next day, as lenient date parsers do.
    """
    ok = (
        month.between(1, 12)
        & day.between(1, 31)
        & hour.between(0, 24)
        & minute.between(0, 59)
    )
    start = F.try_make_timestamp_ntz(
        year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    offset = F.make_dt_interval(day - 1, hour, minute, F.lit(0))
    return F.when(ok, start + offset)


def report_time(c: Column | str) -> Column:
    """Parse ``M/D/YYYY H:MM`` (trimmed, trailing text ignored) to ``timestamp_ntz``.

    ``2/30/2003 0:00`` rolls to 2 March and ``1/2/2000 24:00`` to 3 January.
    Anything else (``unknown``, month 13, a bare date, empty, NULL) is NULL.
    """
    text = F.trim(_as_col(c))
    month, day, year, hour, minute = (
        _group(text, REPORT_TIME_PATTERN, i) for i in range(1, 6)
    )
    return F.when(
        text.rlike(REPORT_TIME_PATTERN), _rolled_time(year, month, day, hour, minute)
    ).cast("timestamp_ntz")


def point_time(c: Column | str) -> Column:
    """Parse a point extract's time: the report form, else ISO ``YYYY-MM-DD HH:MM``,
    else a bare ``M/D/YYYY`` meaning midnight; anything else is NULL."""
    text = F.trim(_as_col(c))
    iso = [_group(text, ISO_MINUTE_PATTERN, i) for i in range(1, 6)]
    month, day, year = (_group(text, DATE_ONLY_PATTERN, i) for i in range(1, 4))
    return F.coalesce(
        report_time(text),
        F.when(
            text.rlike(ISO_MINUTE_PATTERN),
            F.try_make_timestamp_ntz(*iso, F.lit(0)),
        ),
        F.when(
            text.rlike(DATE_ONLY_PATTERN),
            _rolled_time(year, month, day, F.lit(0), F.lit(0)),
        ),
    ).cast("timestamp_ntz")


def decimal(c: Column | str) -> Column:
    """Trimmed decimal text to ``double``; junk, NaN, infinities and overflow give NULL."""
    text = F.trim(_as_col(c))
    value = text.try_cast("double")
    return F.when(
        text.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))),
        value,
    )


def integer(c: Column | str) -> Column:
    """Trimmed integer text (sign and digits only) to ``int``; anything else is NULL.

    ``3.0`` is not an integer and gives NULL, as does a value outside int range.
    """
    text = F.trim(_as_col(c))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def strict_decimal(c: Column | str) -> Column:
    """Decimal text to ``double``, failing the job on the first value that is not a number.

    NULL stays NULL and ``NaN`` is accepted; empty text and junk such as ``2x``,
    ``~5`` or ``1,5`` raise an error that names the rejected value.
    """
    raw = _as_col(c)
    text = F.trim(raw)
    return (
        F.when(raw.isNull(), F.lit(None).cast("double"))
        .when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        .when(text.rlike(NAN_PATTERN), F.lit(float("nan")))
        .otherwise(
            F.raise_error(F.concat(F.lit("not a number: '"), raw, F.lit("'")))
        )
        .cast("double")
    )


def is_blank(c: Column | str) -> Column:
    """True when text is NULL, empty or only spaces."""
    col = _as_col(c)
    return col.isNull() | (F.trim(col) == "")
