import os

import pytest

from keyloom.plans import measurement_jobs, text_jobs
from tests.conftest import line_table, write_table


def _drop(spark, root, i, lines, start_id):
    line_table(spark, lines, file=f"f{i}.txt", start_id=start_id).coalesce(1).write.parquet(
        os.path.join(root, f"drop-{i:03d}"))


def test_outputs_replace_only_when_asked(spark, scratch):
    tables = os.path.join(scratch, "tables")
    write_table(spark, tables, "text_lines", line_table(spark, ["a b", "", "b"]))
    out = os.path.join(scratch, "count")
    assert text_jobs.line_count(spark, tables, out=out).first()["lines"] == 3
    assert spark.read.text(out).first()[0] == "COUNT(*)\t3"
    with pytest.raises(Exception):
        text_jobs.line_count(spark, tables, out=out)
    text_jobs.line_count(spark, tables, out=out, overwrite=True)


READINGS = ["s,101,1.5,2026-01-01T00:10:00", "s,101,x,2026-01-01T00:20:00", "", "t,102,2,2026-01-01T00:30:00"]
LATER = ["s,101,2.5,2026-01-05T00:00:00", "s", "t,102,4,2026-01-09T00:00:00"]


def test_refused_output_leaves_nothing_behind(spark, scratch):
    write_table(spark, scratch, "reading_lines", line_table(spark, READINGS))
    out = os.path.join(scratch, "average")
    os.makedirs(out)
    with pytest.raises(FileExistsError):
        measurement_jobs.station_average(spark, scratch, out=out)
    assert not os.path.exists(out + "_malformed")
    measurement_jobs.station_average(spark, scratch, out=out, overwrite=True)
    assert sorted((r.line_id, r.reason) for r in spark.read.parquet(out + "_malformed").collect()) == [(2, "bad_value"), (3, "blank")]


def test_delimited_text_reads_back_and_sets_tabs_aside(spark, scratch):
    write_table(spark, scratch, "reading_lines", line_table(spark, [*READINGS, "a\tb,1,3", "s,1,0.1"]))
    out = os.path.join(scratch, "text")
    rows = sorted(map(tuple, measurement_jobs.write_delimited_text(spark, scratch, out).collect()))
    assert rows == [("s", 1.6, 2, 0.8), ("t", 2.0, 1, 2.0)]
    assert [r.station for r in spark.read.parquet(out + "_unwritable").collect()] == ["a\tb"]
    with pytest.raises(FileExistsError):
        measurement_jobs.write_delimited_text(spark, scratch, out)


def test_written_order_and_routed_buckets(spark, scratch):
    write_table(spark, scratch, "reading_lines", line_table(spark, [*READINGS, *LATER, "xy,1,1"]))
    write_table(spark, scratch, "text_lines", line_table(spark, [f"w{i % 37} b" for i in range(300)]))
    text_jobs.sort_by_key(spark, scratch, out=os.path.join(scratch, "words"))
    parts = sorted(f for f in os.listdir(os.path.join(scratch, "words")) if f.startswith("part-"))
    lines = [line for part in parts for line in open(os.path.join(scratch, "words", part)).read().splitlines()]
    assert [line.split("\t")[0] for line in lines] == [str(i) for i in range(1, 39)]
    routed = measurement_jobs.routed_token_count(spark, scratch, out=os.path.join(scratch, "routed"))
    for bucket in range(3):
        want = sorted(f"{r.token}\t{r['count']}" for r in routed.where(routed.bucket == bucket).collect())
        assert sorted(r.value for r in spark.read.text(os.path.join(scratch, "routed", f"bucket={bucket}")).collect()) == want
