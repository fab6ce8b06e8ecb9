"""Calendar day and hour of epoch-millisecond timestamps in a chosen zone.

The result never depends on the session time zone. UTC and fixed offsets such
as ``+08:00`` are pure integer arithmetic; region zones (``Asia/Shanghai``)
go through ``convert_timezone`` on a zone-less timestamp and are rendered by
casting to text, which stays correct inside daylight-saving gaps.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

_OFFSET = re.compile(r"^(?:UTC|GMT)?([+-])(\d{1,2})(?::?(\d{2}))?$")


def fixed_offset_millis(zone: str) -> int | None:
    """Offset in ms for UTC or a fixed offset like ``+08:00``; None for region zones."""
    z = zone.strip()
    if z.upper() in ("UTC", "GMT", "Z", "+00:00", "-00:00"):
        return 0
    m = _OFFSET.match(z)
    if not m:
        return None
    sign = -1 if m.group(1) == "-" else 1
    return sign * (int(m.group(2)) * MS_PER_HOUR + int(m.group(3) or 0) * 60_000)


def local_day_hour(ts_ms: Column, zone: str = "UTC") -> tuple[Column, Column]:
    """(dt, hr): local ``yyyy-MM-dd`` and zero-padded ``HH`` of an epoch-ms column."""
    offset = fixed_offset_millis(zone)
    if offset is not None:
        local = F.try_add(ts_ms, F.lit(offset))
        day = F.date_from_unix_date(F.floor(local / MS_PER_DAY).try_cast("int")).cast("string")
        hour = F.lpad(F.floor(F.pmod(local, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("string"), 2, "0")
        return day, hour
    ntz = F.timestamp_add("MILLISECOND", F.when(in_calendar(ts_ms), ts_ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    text = F.convert_timezone(F.lit("UTC"), F.lit(zone), ntz).cast("string")
    return F.substring(text, 1, 10), F.substring(text, 12, 2)


def in_calendar(ts_ms: Column) -> Column:
    """Whether an epoch-ms value lies in the years 1 to 9999; one in nanoseconds doesn't."""
    return ts_ms.between(-62_135_596_800_000, 253_402_300_799_999)


def utc_hour(ts: Column) -> Column:
    """The start of a TIMESTAMP's UTC hour, whatever the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def local_day(ts_ms: Column, zone: str = "UTC") -> Column:
    return local_day_hour(ts_ms, zone)[0]


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_datetime_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a TIMESTAMP in UTC, fraction dropped, whatever the session zone."""
    secs = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / 86_400).cast("int")).cast("string")
    sod = F.pmod(secs, F.lit(86_400))
    clock = F.concat_ws(":", _two_digits(F.floor(sod / 3600)), _two_digits(F.floor(F.pmod(sod, 3600) / 60)),
                        _two_digits(F.pmod(sod, 60)))
    return F.when(ts.isNotNull(), F.concat_ws(" ", day, clock))
