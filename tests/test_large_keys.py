"""Ranks, quantiles and reducers whose keys spread over many tasks or arrive in pieces."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from conftest import data_dir
from frames import assert_frames_match
from tempora.operators.reduce import Drawdown, First, reduce_buckets
from tempora.plans.quotes import resample_first_value
from tempora.sources.tables import read_quotes_per_day


def _rows():
    r = random.Random(5)
    return pd.DataFrame([(k, float(r.choice([1, 2, 2, 2, r.gauss(0, 9)])), i) for i, k in enumerate(["a"] * 4000 + ["b"] * 50 + ["c"] + [None] * 60)],
                        columns=["k", "v", "i"])


def test_drawdown_in_pieces_equals_a_plain_search():
    r = np.random.default_rng(1)
    for _ in range(300):
        closes = r.integers(1, 9, 12).astype(float)
        state, cuts = Drawdown(), sorted(r.choice(11, 3, replace=False) + 1)
        for times, values in zip(np.split(np.arange(12), cuts), np.split(closes, cuts)):
            state.add(times, values)
        falls = [(max(closes[:i + 1]) - closes[i]) / max(closes[:i + 1]) for i in range(12)]
        trough = int(np.argmax(falls))
        times = (int(np.flatnonzero(closes == max(closes[:trough + 1]))[0]), trough) if max(falls) > 0 else (None, None)
        assert state.result() == (12, max(falls), *times)


def test_own_reducer_gives_the_first_value(spark):
    base = data_dir("sf0.01")
    quotes = read_quotes_per_day(spark, base, ["ticker", "trade_date", "close"])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)  # years come in pieces
    try:
        found = reduce_buckets(quotes, ["ticker"], F.make_date(F.year("trade_date"), F.lit(12), F.lit(31)), "trade_date", "close", First,
                               "first_date date, first_close double").withColumnRenamed("bucket", "year_end").toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_frames_match(found, resample_first_value(spark, base).filter("first_date IS NOT NULL").toPandas())
