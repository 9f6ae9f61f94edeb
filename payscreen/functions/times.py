"""Reading event times from text and writing times as text.

Every timestamp here is UTC; the query session must use the UTC time zone
(see ``payscreen.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An event time is the local text yyyy-MM-ddTHH:mm:ss with an optional fraction
# of 1 to 6 digits, and nothing else: no zone, no space, no padding.
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

# A window bound published by a statistics producer: date, T or space, time,
# optional fraction, optional Z or numeric offset.
BOUND_SHAPE = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?\z"
)

SHOWN_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
ISO_ZONED_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def event_time(text: Column) -> Column:
    """Event time of a transaction's timestamp text, NULL unless well formed.

    The strict date resolver rejects impossible dates and hours such as
    February 30 or hour 24; microseconds are kept.
    """
    return F.when(
        F.regexp_like(text, F.lit(EVENT_TIME_SHAPE)),
        F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN)),
    )


def window_bound(text: Column) -> Column:
    """Instant named by a published window bound; no zone means UTC."""
    date = F.regexp_extract(text, BOUND_SHAPE, 1)
    clock = F.regexp_extract(text, BOUND_SHAPE, 2)
    frac = F.regexp_extract(text, BOUND_SHAPE, 3)
    zone = F.regexp_extract(text, BOUND_SHAPE, 4)
    base = F.try_to_timestamp(F.concat(date, F.lit("T"), clock), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    micros = F.when(
        frac != "", F.rpad(F.substring(frac, 2, 6), 6, "0").try_cast("bigint")
    ).otherwise(F.lit(0))
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        F.length(zone) == 6,
        sign
        * (
            F.substring(zone, 2, 2).try_cast("int") * 60
            + F.substring(zone, 5, 2).try_cast("int")
        ),
    ).otherwise(F.lit(0))
    instant = F.unix_micros(base) + micros - offset_minutes.cast("bigint") * 60_000_000
    return F.when(F.regexp_like(text, F.lit(BOUND_SHAPE)) & base.isNotNull(), F.timestamp_micros(instant))


def shown_time(ts: Column) -> Column:
    """A time as the feed shows it: yyyy-MM-dd HH:mm:ss, fraction dropped."""
    return F.date_format(ts, SHOWN_TIME_PATTERN)

