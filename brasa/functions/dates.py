"""Strict parsing of delivered date and datetime text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# YYYY-MM-DD, optionally followed by a space or 'T', HH:MM:SS and an optional 'Z'.
ISO_DATETIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?)?$"


def parse_iso_date(text: Column) -> Column:
    """The date named by text written exactly ``YYYY-MM-DD``; NULL otherwise.

    Impossible dates such as ``2024-02-30`` and any other layout give NULL
    instead of an error, so one bad delivery row never fails a job.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def is_iso_date(text: Column) -> Column:
    """True when ``text`` is a real calendar date written exactly ``YYYY-MM-DD``."""
    return F.coalesce(parse_iso_date(text).isNotNull(), F.lit(False))


def parse_utc_datetime(text: Column) -> Column:
    """Timestamp of ``YYYY-MM-DD[( |T)HH:MM:SS[Z]]`` read as UTC clock time; else NULL.

    The offset is written into the parsed text, so the result does not depend
    on the session time zone.
    """
    day = F.regexp_extract(text, ISO_DATETIME_PATTERN, 1)
    clock = F.regexp_extract(text, ISO_DATETIME_PATTERN, 2)
    clock = F.when(clock == "", F.lit("00:00:00")).otherwise(clock)
    stamp = F.try_to_timestamp(F.concat(day, F.lit(" "), clock, F.lit(" +0000")),
                               F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(text.rlike(ISO_DATETIME_PATTERN), stamp)


def day_start_utc(day: Column) -> Column:
    """Midnight UTC at the start of the date ``day``, as a timestamp."""
    return F.try_to_timestamp(F.concat(day.cast("string"), F.lit(" 00:00:00 +0000")),
                              F.lit("yyyy-MM-dd HH:mm:ss Z"))
