"""Durations as day-to-second intervals, from texts such as ``1 days 12 hours 30 min`` or from a number and a unit."""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spellings of each unit, and its length in seconds.
UNITS = {
    ("d", "day", "days"): 86400, ("h", "hr", "hour", "hours"): 3600, ("m", "min", "minute", "minutes"): 60,
    ("s", "sec", "second", "seconds"): 1, ("ms", "milli", "millis", "millisecond", "milliseconds"): Decimal("0.001"),
}
SECONDS = {name: Decimal(length) for names, length in UNITS.items() for name in names}
_PART = r"([+-]?[0-9]+(?:\.[0-9]+)?)\s*([a-z]+)"


def seconds_of(value: str | tuple[float, str]) -> Decimal:
    """Exact seconds of a duration; raises ValueError for an unknown unit or text."""
    parts = [value] if isinstance(value, tuple) else re.findall(_PART, value.lower())
    rest = "" if isinstance(value, tuple) else re.sub(_PART, "", value.lower())
    if not parts or rest.strip(" ,") or any(unit.lower() not in SECONDS for _, unit in parts):
        raise ValueError(f"not a duration: {value!r}")
    return sum((Decimal(str(number)) * SECONDS[unit.lower()] for number, unit in parts), Decimal(0))


def duration(value: str | tuple[float, str]) -> Column:
    """A constant interval from a text, or from a number and a unit."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds_of(value)).cast("decimal(18,6)"))


def parse_duration(text: Column) -> Column:
    """The interval that each row's text names; null where the text isn't a duration."""
    lowered = F.lower(text)
    parts = F.regexp_extract_all(lowered, F.lit(_PART), F.lit(0))
    lengths = F.create_map(*[F.lit(x) for item in SECONDS.items() for x in (item[0], item[1])])

    def seconds(part: Column) -> Column:
        return (F.regexp_extract(part, _PART, 1).cast("decimal(18,6)") * lengths[F.regexp_extract(part, _PART, 2)]).cast("decimal(18,6)")

    total = F.aggregate(parts, F.lit(0).cast("decimal(18,6)"), lambda sum_, part: (sum_ + seconds(part)).cast("decimal(18,6)"))
    readable = (F.size(parts) > 0) & (F.trim(F.translate(F.regexp_replace(lowered, _PART, ""), ",", " ")) == "")
    return F.when(readable, F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), total))
