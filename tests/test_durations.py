"""Durations from texts and numbers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tempora.functions.durations import duration, parse_duration

TEXTS = {
    "6 days 12 hours": dt.timedelta(days=6, hours=12), "156 hours": dt.timedelta(days=6, hours=12), "1 days 12 hours 30 min": dt.timedelta(hours=36, minutes=30),
    "90s": dt.timedelta(seconds=90), "250 ms": dt.timedelta(milliseconds=250), "1.5 h": dt.timedelta(minutes=90), "2 H, 5 Min": dt.timedelta(hours=2, minutes=5),
    "-1 day": dt.timedelta(days=-1),
}


def test_durations_from_text(spark):
    rows = spark.createDataFrame([(t,) for t in [*TEXTS, "", "soon", "5", "3 moons", "in 3 days", None]], "t string")
    found = {r.t: r.d for r in rows.select("t", parse_duration(F.col("t")).alias("d")).collect()}
    assert found == TEXTS | dict.fromkeys(["", "soon", "5", "3 moons", "in 3 days", None])
    one = spark.range(1).select(*[duration(t).alias(str(i)) for i, t in enumerate(TEXTS)]).first()
    assert list(one) == list(TEXTS.values())


def test_durations_from_a_number_and_a_unit(spark):
    assert spark.range(1).select(duration((12, "h"))).first()[0] == dt.timedelta(hours=12)
    assert spark.range(1).select(duration((0.5, "min"))).first()[0] == dt.timedelta(seconds=30)
    for wrong in ["soon", "", "3 moons", (3, "moons")]:
        with pytest.raises(ValueError):
            duration(wrong)
