"""Joins through a key-sorted file: every match is found, and only the file's needed parts are read."""

import random

import pytest
from pyspark.sql import functions as F

from keyloom.plans import join_jobs
from keyloom.sources import sorted_file
from tests.conftest import line_table, write_table


@pytest.fixture()
def stored(spark, scratch):
    rnd = random.Random(6)
    keys = [f"k{rnd.randint(0, 150):03}" for _ in range(800)] + ["k077"] * 300  # one key over many index entries
    sorted_file.write_sorted(spark.createDataFrame(list(zip(keys, range(len(keys)))), "key string, n int"), "key", scratch + "/s", index_every=16)
    return scratch + "/s", keys


@pytest.mark.parametrize("asked", [["k000"], ["k077", "k077"], ["k150", "a", "z", None], ["k010", "k0105", "k140"], []])
def test_all_records_of_the_asked_keys(spark, stored, asked):
    path, keys = stored
    got = sorted_file.lookup_join(spark.createDataFrame([(k,) for k in asked], "key string"), path, "key", index_every=16)
    assert sorted(r.n for r in got.collect()) == sorted(n for k in asked for n, key in enumerate(keys) if key == k)


def test_only_needed_stretches_are_read(spark, stored):
    path, keys = stored
    for asked in (["k003"], ["k003", "k149"]):
        found = sorted_file.stretches(spark, path, "key", spark.createDataFrame([(k,) for k in asked], "key string"), index_every=16)
        assert len(found) == len(asked) and sum(stop - start for start, stop in found) <= 64 * len(asked)
    joined = sorted_file.lookup_join(spark.createDataFrame([("k003",)], "key string"), path, "key", index_every=16)
    assert "GreaterThanOrEqual(position" in joined._jdf.queryExecution().toString()  # the limits reach the scan
    files = sorted_file.read_sorted(spark, path).groupBy(F.input_file_name()).agg(F.min("position"), F.max("position")).collect()
    [(start, stop)] = sorted_file.stretches(spark, path, "key", spark.createDataFrame([("k003",)], "key string"), index_every=16)
    assert sum(low < stop and high >= start for _, low, high in files) < len(files)


def test_lookup_job(spark, scratch):
    write_table(spark, scratch, "reading_lines", line_table(spark, ["a,1,2", "a,1,2\r", " a,3", "b", "", "c,"]))
    write_table(spark, scratch, "side_lines", line_table(spark, ["a,site,", "c,x,y", "a,", "none"], start_id=11))
    job = lambda **more: join_jobs.key_range_lookup_join(spark, scratch, descriptions=scratch + "/d", out=scratch + "/out", **more)
    assert sorted(map(tuple, job().collect())) == [
        (1, 11, "a", "1,2", "site,"), (1, 13, "a", "1,2", ""), (2, 11, "a", "1,2", "site,"), (2, 13, "a", "1,2", ""), (6, 12, "c", "", "x,y")]
    assert sorted(map(tuple, spark.read.parquet(scratch + "/out_malformed").collect())) == [
        (4, "no_separator", "left"), (5, "blank", "left"), (14, "no_separator", "right")]
    with pytest.raises(FileExistsError):
        job()
    assert job(overwrite=True).count() == 5
