import math
import random

from pyspark.sql import functions as F

from keyloom.functions.parse import to_local_timestamp
from keyloom.operators import aggregates
from keyloom.sources import measurements as m
from tests.conftest import line_table

FIXTURE = ["1,101,1.0", "1,102,2.0", "1,101,6.0", "2,101,10.0", "2,103,20.0", "10,104,5.0",
           "1,101", "1,101,x", "", "01,101, 7 ,2026-01-01T00:00:00\r"]


def summary(valid, **options):
    return aggregates.ranged_summary(aggregates.value_histogram(valid, ["station"]), ["station"], **options)


def test_summaries_match_hand_results(spark):
    valid = m.valid_measurements(line_table(spark, FIXTURE))
    avg = {r.station: (r.total, r.n, r.average) for r in aggregates.sum_count_average(valid, ["station"]).collect()}
    assert avg["1"] == (9.0, 3, 3.0) and avg["2"] == (30.0, 2, 15.0) and avg["10"] == (5.0, 1, 5.0)
    assert avg["01"] == (7.0, 1, 7.0)
    mm = {r.station: (r.min_value, r.max_value, r.n) for r in aggregates.min_max_count(valid, ["station"]).collect()}
    assert mm["1"] == (1.0, 6.0, 3)
    med = {r.station: (r.median, r.stddev) for r in summary(valid).collect()}
    assert med["1"][0] == 2.0 and math.isclose(med["1"][1], 2.645751, rel_tol=1e-6)
    assert med["2"][0] == 15.0 and math.isclose(med["2"][1], 7.071068, rel_tol=1e-6)
    assert med["10"] == (5.0, None)


def test_ranged_summary_equals_direct_aggregates(spark):
    rnd = random.Random(7)
    lines = [f"{rnd.choice(['a', 'a', 'a', 'b', 'c'])},1,{rnd.choice([1.5, 2.0, 2.0, -3.25, 1e7, rnd.randint(-99, 99) / 4])}"
             for _ in range(500)]
    valid = m.valid_measurements(line_table(spark, lines + ["z,1,4"]))
    direct = {r.station: r for r in valid.groupBy("station").agg(
        F.median("value").alias("median"), F.stddev_samp("value").alias("stddev"), F.count("value").alias("n"),
        F.sum("value").alias("total"), F.min("value").alias("min_value"), F.max("value").alias("max_value")).collect()}
    rows = summary(valid, buckets=3).collect()
    assert {r.station for r in rows} == set(direct)
    for r in rows:
        want = direct[r.station]
        assert (r.median, r.n, r.min_value, r.max_value) == (want.median, want.n, want.min_value, want.max_value)
        assert math.isclose(r.total, want.total) and math.isclose(r.average, want.total / want.n)
        assert r.stddev == want.stddev or math.isclose(r.stddev, want.stddev, rel_tol=1e-9)


def test_reasons_are_first_defect(spark):
    rows = m.parse_measurements(line_table(spark, ["", "1,101", "1,101,,x", "1,101,NaN,2026-01-01T00:00:00",
                                                   "1,101,5", "1,101,5,2026-02-30T00:00:00",
                                                   "1,101,5,2026-01-01T00:00:00,extra"])).collect()
    assert [r.reason for r in rows] == ["blank", "too_few_fields", "bad_value", "bad_value", "no_time", "no_time", "ok"]


def test_a_line_is_split_once_whatever_is_asked_of_it(spark, capsys):
    source = line_table(spark, FIXTURE)
    for rows in (m.valid_measurements(source).where("event_time IS NOT NULL"), m.parse_measurements(source).where(F.col("reason") == m.OK)):
        assert [(r.station, r.value) for r in rows.collect()] == [("01", 7.0)]
        rows.explain()
        assert capsys.readouterr().out.count("split(") == 1


def test_numbers_are_matched_once_and_times_only_where_needed(spark, capsys):
    source = line_table(spark, FIXTURE)
    m.parse_measurements(source).where(F.col("reason") == m.OK).explain()
    assert capsys.readouterr().out.count("[eE]") == 1
    m.malformed_measurements(source).explain()
    plan = capsys.readouterr().out
    assert plan.count("[eE]") == 1 and "timestamp" not in plan


def test_local_times_are_exact_or_null(spark):
    times = {"2026-01-31T23:59:59": "2026-01-31 23:59:59", "2026-01-31T23:59:60": "2026-02-01 00:00:00", "0000-02-29T12:00:00": "0000-02-29 12:00:00",
             "2026-02-30T00:00:00": None, "2026-01-01T24:00:00": None, "2026-01-01T00:00:61": None, "2026-01-01T00:00:00Z": None, " 2026-01-01T00:00:00": None}
    rows = spark.createDataFrame([(text,) for text in times], "text string").select("text", to_local_timestamp(F.col("text")).cast("string"))
    assert {text: time for text, time in rows.collect()} == times
