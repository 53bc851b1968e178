"""Upserts, file streams and time zones on small made-up tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.functions.calendar import floor_to_step, hour_of
from tempora.plans.macro import load_releases
from tempora.plans.quotes import ingest_daily_quotes
from tempora.plans.retail import load_order_lines
from tempora.sources.tables import MACRO_MEASURES
from tempora.streaming import jobs
from tempora.streaming.jobs import stream_category_daily_sales, stream_hourly_traffic_counts, stream_latest_keyword_interest

LINE = "row_id long, category string, order_date timestamp_ntz, ship_date timestamp_ntz, sales double, quantity long, loaded_at timestamp_ntz"


def day(n, hour=0):
    return dt.datetime(2024, 3, 1, hour) + dt.timedelta(days=n)


def lines(spark, rows):
    return spark.createDataFrame([(i, "home", day(o, 9), None if s is None else day(s), v, 1, day(l)) for i, o, s, v, l in rows], LINE)


def test_order_lines_upsert_is_repeatable(spark, tmp_path):
    first = lines(spark, [(1, 0, 2, 5.0, 3), (1, 0, 2, 5.0, 3), (2, 1, 0, 7.0, 3), (3, 40, None, None, 41)])
    later = lines(spark, [(1, 0, 2, 6.0, 9), (2, 1, 1, 7.0, 9), (1, 0, 2, 4.0, 2)])
    path = str(tmp_path / "lines")
    got = lambda df: {r.row_id: (r.sales, r.versions) for r in df.collect()}
    assert got(load_order_lines(first, path)) == {1: (5.0, 1)}
    expected = {1: (6.0, 3), 2: (7.0, 2)}
    assert got(load_order_lines(later, path)) == expected
    assert got(load_order_lines(later, path)) == expected
    assert [r.reason for r in spark.read.parquet(f"{path}/quarantine").collect()] == ["no sales"]


def test_wrong_quarters_are_quarantined_once(spark, tmp_path):
    rows = [(1, "A", 2020, 1, day(0)), (2, "A", 2020, 7, day(0)), (3, "A", 2021, None, day(0))]
    batch = spark.createDataFrame(rows, "macro_id long, economy string, year int, quarter int, released_at timestamp_ntz")
    batch = batch.selectExpr("*", *[f"CAST(1 AS double) AS {measure}" for measure in MACRO_MEASURES])
    for _ in range(2):
        assert load_releases(batch, str(tmp_path)).count() == 1
        assert {r.macro_id for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == {2, 3}
        assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 2


def test_tickers_of_digits_stay_text(spark, tmp_path):
    rows = [(1, "0012", "X", dt.date(2024, 1, 2), 1.0, 5), (2, "0013", "X", dt.date(2024, 1, 2), 1.0, 5)]
    spark.createDataFrame(rows, "quote_id long, ticker string, exchange string, trade_date date, close double, volume long").write.parquet(
        str(tmp_path / "daily_quotes.parquet"))
    assert {r.ticker for r in ingest_daily_quotes(spark, str(tmp_path)).collect()} == {"0012", "0013"}


def test_streams_read_folders_in_several_batches(spark, tmp_path):
    table = tmp_path / "order_lines.parquet"
    first = lines(spark, [(1, 0, 2, 5.0, 3), (2, 0, 2, 2.0, 3), (3, 1, None, 4.0, 3)])
    first.repartition(3).write.parquet(str(table))
    run = str(tmp_path / "run")
    got = lambda: {r.order_day.day: (r.sales, r.lines) for r in stream_category_daily_sales(spark, str(tmp_path), run).collect()}
    assert got() == {1: (7.0, 2), 2: (4.0, 1)}
    lines(spark, [(1, 0, 2, 9.0, 8), (4, 1, None, 1.0, 8)]).write.mode("append").parquet(str(table))
    assert got() == {1: (11.0, 2), 2: (5.0, 2)}  # restarted with a revision and a late line
    assert got() == {1: (11.0, 2), 2: (5.0, 2)}


def test_interrupted_merge_is_done_again(spark, tmp_path, monkeypatch):
    table, run = str(tmp_path / "order_lines.parquet"), str(tmp_path / "run")
    got = lambda: {r.order_day.day: (r.sales, r.lines) for r in stream_category_daily_sales(spark, str(tmp_path), run).collect()}
    lines(spark, [(1, 0, 2, 5.0, 3), (2, 0, 2, 2.0, 3)]).write.parquet(table)
    assert got() == {1: (7.0, 2)}
    lines(spark, [(1, 4, None, 6.0, 8)]).write.mode("append").parquet(table)  # the line moves to another day

    def stop_before_result(spark, root, version, empty, read=jobs.read_version):
        if root.endswith("result"):
            raise InterruptedError
        return read(spark, root, version, empty)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "read_version", stop_before_result)
        got()
    assert got() == {1: (2.0, 1), 5: (6.0, 1)}


@pytest.mark.parametrize("job, table, state, rows", [
    (stream_category_daily_sales, "order_lines", "state", None),
    (stream_hourly_traffic_counts, "traffic_counts", "ids",
     "id AS reading_id, 7L AS sensor_id, TIMESTAMP_NTZ '2024-03-01 05:10:00' AS reading_ts, 2L AS vehicle_count, "
     "TIMESTAMP_NTZ '2024-03-01 06:00:00' AS received_at"),
    (stream_latest_keyword_interest, "keyword_interest", "obs",
     "id AS obs_id, 'tea' AS keyword, 'DE' AS geo, DATE '2024-03-04' AS week, 1D AS interest, "
     "TIMESTAMP_NTZ '2024-03-11 00:00:00' AS fetched_at"),
])
def test_state_is_written_once_for_many_batches(spark, tmp_path, job, table, state, rows):
    made = lines(spark, [(i, 0, 2, 5.0, 3) for i in range(3)]) if rows is None else spark.range(3).selectExpr(*rows.split(", "))
    made.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    run = tmp_path / "run"
    assert job(spark, str(tmp_path), str(run)).count() == 1
    assert len(list((run / "checkpoint/commits").glob("[0-9]*"))) > 1
    assert len(list((run / state).glob("v=*"))) == 1


def test_traffic_stream_counts_repeats_once(spark, tmp_path):
    rows = [(1, 7, day(0, 5), 10, day(0, 6)), (1, 7, day(0, 5), 10, day(0, 6)), (2, 7, day(0, 5), 3, day(2))]
    spark.createDataFrame(rows, "reading_id long, sensor_id long, reading_ts timestamp_ntz, vehicle_count long, received_at timestamp_ntz"
                          ).repartition(2).write.parquet(str(tmp_path / "traffic_counts.parquet"))
    [row] = stream_hourly_traffic_counts(spark, str(tmp_path), str(tmp_path / "run")).collect()
    assert (row.vehicles, row.readings, row.late_readings) == (13, 2, 1)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hours_do_not_depend_on_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:  # clocks skip this hour in New York
        ts = F.lit("2024-03-10 02:41:07").cast("timestamp_ntz")
        row = spark.range(1).select(hour_of(ts).cast("string").alias("h"), floor_to_step(ts, 6 * 3600).cast("string").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.h, row.s) == ("2024-03-10 02:00:00", "2024-03-10 00:00:00")
