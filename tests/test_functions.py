"""Edge cases of the column expressions: parsing, snapping, degrees, buckets, bins."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from heatcall.functions import (
    bucket_label,
    bucket_order,
    degree_from_text,
    digits_only,
    interval_bin,
    parse_arrival,
    parse_reading_time,
    snap_legacy,
    snap_nearest,
)


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_arrival_accepts_unpadded_fields_only_with_two_digit_years(spark):
    rows = [("7/4/16", "9:05:07"), ("2/30/16", "9:05:07"), ("7/4/2016", "9:05:07"), ("07/04/16", "10:23:59"),
            ("7/4/16", "n/a"), ("7/4/16", ""), (None, "10:00:00"), ("7/4/16 ", "10:00:00")]
    got = _one(spark, rows, "d string, t string", parse_arrival(F.col("d"), F.col("t")))
    assert got == [datetime(2016, 7, 4, 9, 5, 7), None, None, datetime(2016, 7, 4, 10, 23, 59), None, None, None, None]


def test_parse_reading_time_ignores_text_after_the_minute(spark):
    rows = [("2016-07-04", "10:54"), ("2016-7-4", "10:15:54"), ("7/4/2016", "10:54"), ("2016-02-30", "10:54")]
    got = _one(spark, rows, "d string, t string", parse_reading_time(F.col("d"), F.col("t")))
    assert got == [datetime(2016, 7, 4, 10, 54), datetime(2016, 7, 4, 10, 15), None, None]


def test_snapping_modes(spark):
    times = [datetime(2016, 7, 4, 10, 23, 59), datetime(2016, 7, 4, 10, 24), datetime(2016, 7, 4, 10, 59, 59),
             datetime(2016, 1, 1, 0, 10)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    rows = df.select(snap_nearest(F.col("ts")).alias("n"), snap_legacy(F.col("ts")).alias("l")).collect()
    assert [r.n for r in rows] == [datetime(2016, 7, 4, 9, 54), datetime(2016, 7, 4, 10, 54),
                                   datetime(2016, 7, 4, 10, 54), datetime(2015, 12, 31, 23, 54)]
    assert [r.l for r in rows] == [datetime(2016, 7, 3, 10, 54), datetime(2016, 7, 4, 10, 54),
                                   datetime(2016, 7, 4, 10, 54), datetime(2015, 12, 31, 0, 54)]


def test_wall_clock_times_do_not_move_in_a_daylight_saving_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, [("3/13/16", "02:30:00")], "d string, t string",
                   snap_nearest(parse_arrival(F.col("d"), F.col("t")), 54, 0))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [datetime(2016, 3, 13, 2, 54)]


def test_degrees_round_half_to_even_and_reject_junk(spark):
    texts = ["69.5", "70.5", "0.5", "-0.4", "1.5", "M", "71F", "NaN", "", None, "-99.0", "+3"]
    got = _one(spark, [(t,) for t in texts], "t string", degree_from_text(F.col("t")))
    assert got == [70, 70, 0, 0, 2, None, None, None, None, None, -99, 3]


def test_buckets_and_their_sort_letters(spark):
    degrees = [-1, 0, 9, 10, 119, 120, None]
    df = spark.createDataFrame([(d,) for d in degrees], "d int")
    rows = df.select(bucket_label(F.col("d")).alias("b"), bucket_order(F.col("d")).alias("o")).collect()
    assert [r.b for r in rows] == [None, "0s", "0s", "10s", "110s", None, None]
    assert [r.o for r in rows] == [None, "A", "A", "B", "L", None, None]


def test_zip_digits_are_not_truncated(spark):
    got = _one(spark, [("MD 21201",), ("21201-1234",), (" 21201 ",), (None,)], "z string", digits_only(F.col("z")))
    assert got == ["21201", "212011234", "21201", None]


def test_interval_bins_close_on_the_right(spark):
    got = _one(spark, [(60,), (65,), (70,), (71,), (80,), (81,)], "d int", interval_bin(F.col("d"), F.lit(60)))
    assert got == ["[60,70]", "[60,70]", "[60,70]", "(70,80]", "(70,80]", "(80,90]"]


def test_patterns_end_where_the_text_ends(spark):
    from heatcall.functions import is_plain_decimal, parse_arrival

    df = spark.createDataFrame([("7/4/16", "10:30:59", "70"), ("7/4/16", "10:30:60", "70\n"), ("7/4/16", "10:30:00\n", "7x")], "d string, t string, n string")
    got = [tuple(r) for r in df.select(parse_arrival(df.d, df.t).isNotNull(), is_plain_decimal(df.n)).collect()]
    assert got == [(True, True), (False, False), (False, False)]
