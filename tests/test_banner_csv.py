"""CSV feeds with banner lines, read in small byte ranges.  The feeds are made up for the test."""

import io
import random

import pytest

from tempora.sources.banner_csv import read_feeds

SCHEMA = "id bigint, name string, value double"


def _feed(rows, banners, columns):
    out = io.StringIO()
    for banner in banners:
        out.write(banner + "\n")
    out.write(",".join(columns) + "\n")
    for row in rows:
        cells = {"id": str(row[0]), "name": '"' + row[1].replace('"', '""') + '"', "value": "" if row[2] is None else repr(row[2]), "more": "x"}
        out.write(",".join(cells[c] for c in columns) + "\n")
    return out.getvalue()


@pytest.mark.parametrize("size", [97, 1000, 1 << 27])
def test_feeds_come_back_unchanged(spark, tmp_path, size):
    r = random.Random(size)
    parts = ["a", "é", ",", '"', "\n", "\\", " ", "﻿", "1", "id,name,value", "\r", ""]
    texts = ["", "01", "2020-01", "\n" * 300, *["".join(r.choices(parts, k=r.randint(0, 12))) for _ in range(600)]]
    rows = [(i, t, r.choice([None, r.random() * 1e9, -0.1])) for i, t in enumerate(texts)]
    cuts = [(rows[:300], ['A banner with one " quote', ",,,"], ["id", "name", "value"]), (rows[300:500], [], ["more", "value", "name", "id"]),
            (rows[500:], ["b"] * 40, ["name", "id", "more", "value"]), ([], ["empty"], ["id", "name", "value"])]
    for i, cut in enumerate(cuts):
        (tmp_path / f"feed{i}.csv").write_bytes(_feed(*cut).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        found = [tuple(row) for row in read_feeds(spark, str(tmp_path), SCHEMA).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(found, key=lambda row: row[0]) == rows


def test_a_feed_without_header_is_an_error(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("Total\n1,2,3\n")
    with pytest.raises(ValueError, match="no header"):
        read_feeds(spark, str(tmp_path), SCHEMA)
