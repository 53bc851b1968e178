"""Calendar expressions: buckets, parts, labels and text-period parsing.

All functions return Spark ``Column`` expressions, so they run inside
whole-stage code generation and push no work through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule aliases accepted by ``bucket``; newer spellings map to the classic ones.
RULE_ALIASES = {"ME": "M", "QE": "Q", "YE": "A", "Y": "A", "YS": "AS", "h": "H", "min": "T",
                "BME": "BM", "BQE": "BQ", "BYE": "BA", "BYS": "BAS"}


def day_of(ts: Column | str) -> Column:
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def weekday0(ts: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(F.col(ts) if isinstance(ts, str) else ts)


def week_ending_sunday(d: Column) -> Column:
    """The Sunday that ends the Monday-to-Sunday week of ``d`` (``d`` itself on Sunday)."""
    return F.next_day(F.date_sub(d, 1), "SUN")


def quarter_end(d: Column) -> Column:
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))


def year_end(d: Column) -> Column:
    return F.make_date(F.year(d), F.lit(12), F.lit(31))


def business_day(d: Column) -> Column:
    """Monday to Friday stay; Saturday and Sunday fall back to the preceding Friday."""
    return F.date_sub(d, F.greatest(weekday0(d) - 4, F.lit(0)))


def semi_month_start(d: Column) -> Column:
    """The 1st of the month before the 15th, else the 15th."""
    first = F.trunc(d, "month")
    return F.when(F.dayofmonth(d) < 15, first).otherwise(F.date_add(first, 14))


def semi_month_end(d: Column) -> Column:
    """The 15th on or before the 15th, else the month end."""
    return F.when(F.dayofmonth(d) <= 15, F.date_add(F.trunc(d, "month"), 14)).otherwise(F.last_day(d))


def last_weekday(d: Column, unit: str, months: int) -> Column:
    """The earliest day on or after ``d`` that is the last weekday of a month, quarter or year."""
    def end(day: Column) -> Column:
        return business_day(F.last_day(F.add_months(F.trunc(day, unit), months - 1)))

    return F.when(d <= end(d), end(d)).otherwise(end(F.add_months(d, months)))


def first_weekday(d: Column, unit: str, months: int) -> Column:
    """The latest day on or before ``d`` that is the first weekday of a month, quarter or year."""
    def start(day: Column) -> Column:
        first = F.trunc(day, unit)
        return F.date_add(first, F.when(weekday0(first) >= 5, 7 - weekday0(first)).otherwise(0))

    return F.when(d >= start(d), start(d)).otherwise(start(F.add_months(d, -months)))


def bucket(rule: str, ts: Column) -> Column:
    """Calendar bucket label for a resampling rule (dates for day and coarser rules)."""
    rule = RULE_ALIASES.get(rule, rule)
    d = F.to_date(ts)
    rules = {
        "D": d,
        "W": week_ending_sunday(d),
        "M": F.last_day(d),
        "MS": F.trunc(d, "month"),
        "Q": quarter_end(d),
        "QS": F.trunc(d, "quarter"),
        "A": year_end(d),
        "AS": F.trunc(d, "year"),
        "B": business_day(d),
        "BM": last_weekday(d, "month", 1),
        "BQ": last_weekday(d, "quarter", 3),
        "BA": last_weekday(d, "year", 12),
        "BMS": first_weekday(d, "month", 1),
        "BQS": first_weekday(d, "quarter", 3),
        "BAS": first_weekday(d, "year", 12),
        "SMS": semi_month_start(d),
        "SM": semi_month_end(d),
    }
    if rule not in rules:
        raise ValueError(f"unsupported calendar rule {rule!r}")
    return rules[rule]


def floor_to_step(ts: Column, step_seconds: int) -> Column:
    """Floor a zone-less timestamp to a multiple of ``step_seconds`` counted from its midnight."""
    secs = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts)).cast("int")
    floored = secs - F.pmod(secs, F.lit(step_seconds))
    # Dates and zone-less times never pass through the session's time zone.
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), floored.cast("decimal(18,6)"))


def hour_of(ts: Column) -> Column:
    """Truncate to the hour, keeping the zone-less type."""
    return floor_to_step(ts, 3600)


def month_end_shift(d: Column) -> Column:
    """One month-end offset: a mid-month date moves to its own month end, a month end to the next."""
    return F.when(d == F.last_day(d), F.last_day(F.add_months(d, 1))).otherwise(F.last_day(d))


# Date layouts accepted for monthly text periods, and the pattern that picks each.
PERIOD_PATTERNS = {
    "relative_year": r"^000(\d)-(\d{1,2})$",  # 000Y-MM means 190Y-MM
    "year_month": r"^(\d{4})-(\d{1,2})$",  # yyyy-MM
    "us_date": r"^(\d{1,2})/(\d{1,2})/(\d{4})$",  # M/d/yyyy
    "iso_date": r"^(\d{4})-(\d{1,2})-(\d{1,2})$",  # yyyy-MM-dd
}


def clean_period_text(text: Column) -> Column:
    """Drop a leading byte-order mark and surrounding white space."""
    return F.regexp_replace(text, r"^[\s\x{FEFF}]+|\s+$", "")


def parse_month(text: Column) -> Column:
    """First day of the month named by a monthly text period, or null when unreadable."""
    s = clean_period_text(text)
    p = PERIOD_PATTERNS

    def grp(pattern: str, i: int) -> Column:
        return F.regexp_extract(s, pattern, i)

    iso = (
        F.when(s.rlike(p["relative_year"]),
               F.concat(F.lit("190"), grp(p["relative_year"], 1), F.lit("-"), grp(p["relative_year"], 2), F.lit("-1")))
        .when(s.rlike(p["year_month"]), F.concat(grp(p["year_month"], 1), F.lit("-"), grp(p["year_month"], 2), F.lit("-1")))
        .when(s.rlike(p["us_date"]),
              F.concat(grp(p["us_date"], 3), F.lit("-"), grp(p["us_date"], 1), F.lit("-"), grp(p["us_date"], 2)))
        .when(s.rlike(p["iso_date"]), s)
    )
    return F.trunc(F.try_to_date(iso, "y-M-d"), "month")


def quarter_start(year: Column, quarter: Column) -> Column:
    return F.make_date(year, (quarter - 1) * 3 + 1, F.lit(1))


def quarter_last_day(year: Column, quarter: Column) -> Column:
    return F.last_day(F.make_date(year, quarter * 3, F.lit(1)))
