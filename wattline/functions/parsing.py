"""Column expressions that turn raw text fields into typed values.

Every rule here is a pure ``Column -> Column`` expression built from Spark
built-ins, so it runs inside whole-stage code generation on the executors and
never throws on bad input (ANSI mode is on, so only ``try_*`` functions are
used on untrusted text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by the field trim: ASCII space and tab only. Other
# Unicode spaces (such as a no-break space) stay and make a field invalid.
ASCII_BLANKS = " \t"

# Field shapes accepted on input (``\z`` is the very end of the text; ``$``
# would also match before a trailing line break).
DATE_MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
DATE_YMD_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
TIME_HM_PATTERN = r"^[0-9]{1,2}:[0-9]{2}\z"
KWH_PATTERN = r"^-?[0-9]+(\.[0-9]{0,6})?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

KWH_TYPE = "decimal(18,6)"
USAGE_TYPE = "decimal(18,3)"
TEMP_TYPE = "decimal(5,1)"

# Temperature text that stands for "unknown" in the legacy stores.
TEMP_SENTINEL = -999


def trim_ascii(c: Column) -> Column:
    """Trim ASCII spaces and tabs from both ends, keeping other whitespace."""
    # Trimming spaces alone is much faster than trimming a set of characters, and tabs are rare.
    return F.when(F.contains(c, F.lit("\t")), F.trim(c, F.lit(ASCII_BLANKS))).otherwise(F.trim(c))


def strip_line_noise(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(F.startswith(line, F.lit("\ufeff")), F.substring(line, 2, F.length(line))).otherwise(line)
    return F.when(F.endswith(line, F.lit("\r")), F.substring(no_bom, 1, F.length(no_bom) - 1)).otherwise(no_bom)


def field(parts: Column, i: int) -> Column:
    """1-based field ``i`` of a split line, NULL when the line is shorter."""
    return F.get(parts, i - 1)


def parse_mdy_date(text: Column) -> Column:
    """``M/d/yyyy`` (one- or two-digit month and day) to DATE, NULL if not a real date."""
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    # A cast reads a date several times faster than a date pattern.
    ymd = F.concat_ws("-", F.substring_index(text, "/", -1), F.substring_index(text, "/", 1), day)
    return F.when(text.rlike(DATE_MDY_PATTERN), ymd.try_cast("date"))


def parse_ymd_date(text: Column) -> Column:
    """Exactly ``yyyy/MM/dd`` to DATE, NULL if not a real date."""
    return F.when(text.rlike(DATE_YMD_PATTERN), F.try_to_date(text, "yyyy/MM/dd"))


def _time_parts(text: Column) -> tuple[Column, Column]:
    hour = F.substring_index(text, ":", 1).try_cast("int")
    minute = F.substring_index(text, ":", -1).try_cast("int")
    return hour, minute


def parse_start_minute(text: Column) -> Column:
    """``H:mm`` or ``HH:mm`` (hour 0-23, minute 0-59) to minutes after midnight, else NULL."""
    hour, minute = _time_parts(text)
    ok = text.rlike(TIME_HM_PATTERN) & (hour <= 23) & (minute <= 59)
    return F.when(ok, hour * 60 + minute)


def start_timestamp(usage_date: Column, start_minute: Column) -> Column:
    """Wall-clock start of an interval as TIMESTAMP_NTZ (no zone is known)."""
    return usage_date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), start_minute.cast("int"))


def daypart(start_minute: Column) -> Column:
    """Quarter-hour slot of the day, 0..95."""
    return F.floor(start_minute / 15).cast("int")


def parse_kwh(text: Column) -> Column:
    """Optional minus, digits, optional point and up to six decimals, as DECIMAL(18,6)."""
    return F.when(text.rlike(KWH_PATTERN), text.try_cast(KWH_TYPE))


def parse_int(text: Column, type_name: str = "int") -> Column:
    """Whole number text to an integer type, NULL when not a number."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def parse_decimal(text: Column, type_name: str) -> Column:
    """Plain decimal text (no exponent, no grouping) to ``type_name``, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(type_name))


def parse_temperature(text: Column) -> Column:
    """Temperature text to DECIMAL(5,1); NULL, empty, non-numeric and -999 are unknown."""
    value = parse_decimal(trim_ascii(text), TEMP_TYPE)
    return F.when(value != F.lit(TEMP_SENTINEL), value)


def classify_flag(flag: Column) -> Column:
    """``actual`` for exactly ``A``, ``estimated`` for exactly ``E``, else ``other``.

    The test is case-sensitive and untrimmed: ``a``, `` A`` and an empty flag
    are all ``other``.
    """
    return (
        F.when(flag == F.lit("A"), F.lit("actual"))
        .when(flag == F.lit("E"), F.lit("estimated"))
        .otherwise(F.lit("other"))
    )
