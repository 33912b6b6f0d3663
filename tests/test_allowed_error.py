"""Approximate and sampling jobs stay within their allowed error at sf0.01."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from keyloom.plans import bloom_jobs, measurement_jobs, text_jobs


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_tokens_within_five_percent(spark, sf):
    exact = text_jobs.distinct_tokens(spark, sf).count()
    est = text_jobs.approx_distinct_tokens(spark, sf).first()["estimate"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_station_median_rank_error(spark, sf):
    values = {}
    for r in measurement_jobs.project_fields(spark, sf).collect():
        values.setdefault(r.station, []).append(r.value)
    for r in measurement_jobs.approx_station_median(spark, sf).collect():
        vs = sorted(values[r.station])
        assert r.n == len(vs) and r.median_estimate in vs
        lo = vs.index(r.median_estimate) + 1
        hi = len(vs) - vs[::-1].index(r.median_estimate)
        mid = (len(vs) + 1) / 2
        assert min(abs(p - mid) for p in (lo, hi, min(max(mid, lo), hi))) <= 0.01 * len(vs) + 1


def test_line_sample_size_repeatable_and_keeps_hot_share(spark, sf):
    n = spark.read.parquet(os.path.join(sf, "reading_lines.parquet")).count()
    a = measurement_jobs.line_sample(spark, sf, 0.5, 42)
    kept = a.count()
    assert abs(kept - 0.5 * n) <= 5 * math.sqrt(0.25 * n)
    assert {r.line_id for r in a.collect()} == {r.line_id for r in measurement_jobs.line_sample(spark, sf, 0.5, 42)
                                                .repartition(7).collect()}
    hot = F.col("line").startswith("10001,")
    src = spark.read.parquet(os.path.join(sf, "reading_lines.parquet"))
    share_in = src.where(hot).count() / n
    share_out = a.where(hot).count() / kept
    assert abs(share_in - share_out) <= 0.01


def test_sample_estimated_group_count_error(spark, sf):
    exact = {r.category: r.lines for r in measurement_jobs.category_line_count(spark, sf).collect()}
    est = {r.category: r.estimate for r in measurement_jobs.sample_estimated_group_count(spark, sf).collect()}
    for c, n in exact.items():
        if n >= 1000:
            assert c in est
        if c in est:
            assert abs(est[c] - n) <= 15 * math.sqrt(n) + 10


def test_heavy_hitters_cover_the_threshold(spark, sf):
    counts = {r.token: r["count"] for r in text_jobs.word_count_whitespace(spark, sf).collect()}
    total = sum(counts.values())
    got = {r.token: r.estimated_count for r in text_jobs.approx_heavy_hitters(spark, sf).collect()}
    assert {t for t, c in counts.items() if c >= 0.001 * total} <= set(got)
    assert all(counts[t] >= 0.0005 * total and abs(got[t] - counts[t]) <= 0.0005 * total for t in got)


def test_bloom_probe_has_no_false_negatives(spark, sf):
    exact = {r.line_id for r in bloom_jobs.bloom_semi_join(spark, sf).collect()}
    probe = {r.line_id for r in bloom_jobs.bloom_probe(spark, sf).collect()}
    assert exact <= probe
