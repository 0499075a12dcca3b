"""Column expressions that render typed values in the legacy text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.parsing import TEMP_SENTINEL

# Text forms used by the legacy stores and the usage export.
SOURCE_DATE_FORMAT = "M/d/yyyy"  # interval files and reading keys, no leading zeros
WAREHOUSE_DATE_FORMAT = "yyyy/MM/dd"  # daily summary, weather and export, zero padded
WEEKDAY_FORMAT = "EEEE"  # full English weekday name

# Header and separator of the usage export file.
EXPORT_HEADER = ["DateKey", "PeriodDate", "Usage", "AvgTemp", "AccountID"]
EXPORT_SEPARATOR = ", "


def source_date(d: Column) -> Column:
    """Date as ``M/d/yyyy`` without leading zeros."""
    return F.date_format(d, SOURCE_DATE_FORMAT)


def warehouse_date(d: Column) -> Column:
    """Date as zero-padded ``yyyy/MM/dd``, so text order is date order."""
    return F.date_format(d, WAREHOUSE_DATE_FORMAT)


def reading_key(start_ts: Column) -> Column:
    """Legacy range key of a reading: date text, a space, start time ``H:mm``.

    Built from the wall-clock parts, so the session's time zone cannot shift it.
    """
    date = F.concat_ws("/", F.month(start_ts), F.day(start_ts), F.year(start_ts))
    return F.concat(date, F.lit(" "), F.hour(start_ts), F.lit(":"), F.lpad(F.minute(start_ts).cast("string"), 2, "0"))


def weekday_name(d: Column) -> Column:
    """Full English weekday name (``Friday``)."""
    return F.date_format(d, WEEKDAY_FORMAT)


def format_3dp(x: Column) -> Column:
    """At most three decimals, half-even, no trailing zeros and no grouping.

    ``0``, ``0.5``, ``30.24``. Rounds once with ``bround`` before rendering, so
    values that round to zero render as ``0`` rather than ``-0``.
    """
    rounded = F.bround(x.cast("decimal(38,6)"), 3)
    return F.call_function("format_number", rounded, F.lit("###.###"))


def temp_text(avg_temp: Column) -> Column:
    """Temperature rendered like usage, with ``-999`` when unknown."""
    return F.coalesce(format_3dp(avg_temp), F.lit(str(TEMP_SENTINEL)))


def temp_or_sentinel(avg_temp: Column) -> Column:
    """Unknown temperature as the numeric sentinel -999."""
    return F.coalesce(avg_temp, F.lit(TEMP_SENTINEL).cast("decimal(5,1)"))


def csv_line(values: list[Column], sep: str = EXPORT_SEPARATOR) -> Column:
    """Join values unquoted with ``sep``; a NULL value renders as empty text."""
    return F.concat_ws(sep, *[F.coalesce(v.cast("string"), F.lit("")) for v in values])
