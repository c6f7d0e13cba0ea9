"""Zone-free time arithmetic on TIMESTAMP_NTZ columns.

Readings carry local plant time without a zone. Spark's ``date_trunc``
returns a zoned timestamp and watermarks only accept zoned ones, so these
helpers floor and convert with plain field arithmetic, which gives the same
answer under every session time zone, daylight-saving gaps included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.columns import col_

EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def clock(as_of: str | None) -> Column:
    """The given wall-clock time, or the current local time for None."""
    return F.localtimestamp() if as_of is None else ntz_literal(as_of)


def _seconds(ts: Column) -> Column:
    """Seconds within the minute, fraction included, as decimal(8,6)."""
    return F.date_part(F.lit("SECOND"), ts)


def seconds_interval(seconds: Column) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def minutes_interval(minutes: int | Column) -> Column:
    m = F.lit(minutes) if isinstance(minutes, int) else minutes
    return F.make_dt_interval(F.lit(0), F.lit(0), m, F.lit(0))


def floor_second(ts: str | Column) -> Column:
    t = col_(ts)
    return t - seconds_interval(_seconds(t) - F.second(t).cast("decimal(8,6)"))


def floor_minute(ts: str | Column) -> Column:
    t = col_(ts)
    return t - seconds_interval(_seconds(t))


def floor_hour(ts: str | Column) -> Column:
    t = col_(ts)
    return floor_minute(t) - minutes_interval(F.minute(t))


def floor_day(ts: str | Column) -> Column:
    return F.to_date(col_(ts)).cast("timestamp_ntz")


def floor_to(ts: str | Column, grain: str) -> Column:
    grains = {"second": floor_second, "minute": floor_minute, "hour": floor_hour, "day": floor_day}
    if grain not in grains:
        raise ValueError(f"grain must be one of {sorted(grains)}, not {grain!r}")
    return grains[grain](ts)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock time."""
    t = col_(ts)
    return (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000)
        + (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * F.lit(1_000_000)
        + (_seconds(t) * 1_000_000).cast("long")
    )


def to_event_time(ts: str | Column) -> Column:
    """Wall-clock NTZ time as a zoned instant at UTC, for watermarks."""
    return F.timestamp_micros(epoch_micros(ts))


def from_event_time(instant: str | Column) -> Column:
    """Inverse of :func:`to_event_time`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_(instant)), ntz_literal(EPOCH_NTZ))


# Years start at 0001. Second 60 has to be refused here, as Spark would carry it into the next minute.
_WALL_CLOCK = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def parse_wall_clock(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a wall-clock TIMESTAMP_NTZ; NULL if it does not parse.

    The fields are assembled directly, so no session time zone is involved
    and times inside a daylight-saving gap keep their wall-clock value.
    """
    t = col_(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    return F.when(
        t.rlike(_WALL_CLOCK),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )
