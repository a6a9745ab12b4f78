"""Parsing of feed text into typed values.

Every parser is total: unreadable text becomes NULL and never raises, which
matters because Spark runs with ANSI mode on and a plain ``cast`` would fail
the whole job on one bad value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeline.schemas import PRICE_TYPE

# Whole-number text, optionally followed by a zero fraction ("3", "3.0", "-4").
_WHOLE_NUMBER = r"^([+-]?[0-9]+)(\.0*)?$"
# Feed date texts: yyyy-M-d alone, or yyyy-MM-dd with HH:mm:ss.
_FEED_DATE = r"^[0-9]{4}-([0-9]{1,2}-[0-9]{1,2}|[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})$"
# Drop folder of a source file path such as "g12/sales_transactions_SS_raw_12.csv".
_DROP_FOLDER = r"(^|/)g([0-9]+)/[^/]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id(c: Column | str) -> Column:
    """Text id -> bigint: whole numbers only ('3', '3.0'); '3.7', 'x-1', '' -> NULL."""
    digits = F.regexp_extract(F.trim(_col(c)), _WHOLE_NUMBER, 1)
    return F.when(digits != "", digits).try_cast("bigint")


def parse_int(c: Column | str) -> Column:
    """Text count -> int, with the same whole-number rule as ids."""
    digits = F.regexp_extract(F.trim(_col(c)), _WHOLE_NUMBER, 1)
    return F.when(digits != "", digits).try_cast("int")


def parse_price(c: Column | str) -> Column:
    """Text price -> decimal(18,2), rounding float noise half up; bad text -> NULL."""
    return F.trim(_col(c)).try_cast(PRICE_TYPE)


def parse_date_text(c: Column | str) -> Column:
    """Feed date text -> timestamp without zone; only yyyy-M-d and yyyy-MM-dd HH:mm:ss are read."""
    text = _col(c)
    return F.when(text.rlike(_FEED_DATE), text.try_cast("timestamp_ntz"))


def parse_flag(c: Column | str) -> Column:
    """'true'/'false' in any case -> boolean; anything else -> NULL."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def drop_number(source_file: Column | str) -> Column:
    """The integer N of the g<N> delivery folder in a source file path."""
    return F.regexp_extract(_col(source_file), _DROP_FOLDER, 2).try_cast("bigint")


def drop_name(source_file: Column | str) -> Column:
    """The folder name g<N> of a source file path (the batch id of that drop)."""
    n = F.regexp_extract(_col(source_file), _DROP_FOLDER, 2)
    return F.when(n != "", F.concat(F.lit("g"), n))


def wall_clock(value) -> Column:
    """A zone-less timestamp literal for a date or datetime, built from its ISO text.

    Going through text keeps the literal independent of both the Python
    process's and the session's time zone.
    """
    import datetime as _dt
    if isinstance(value, _dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        raise TypeError(f"expected a date or datetime, got {type(value).__name__}")
    return F.lit(text).cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less (UTC) timestamp.

    Computed from the wall-clock fields, because ``timestampdiff`` on zone-less
    values still applies the session zone's daylight-saving gaps.
    """
    c = _col(ts)
    days = F.unix_date(F.to_date(c)).cast("bigint")
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("bigint")
    seconds = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint")
    return days * F.lit(86_400_000_000) + clock * F.lit(1_000_000) + seconds
