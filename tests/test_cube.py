"""The measurement cube: hand-computed figures, later loads, and the allowed error of its station counts."""

from datetime import date

import duckdb
import pytest

from keyloom.plans import cube_jobs, reference_sql
from tests.conftest import line_table, write_table

JAN, FEB = date(2026, 1, 1), date(2026, 2, 1)
READINGS = ["a,x,1,2026-01-01T00:00:00", "a,x,2,2026-01-09T00:00:00\r", "b,y,6,2026-01-31T23:59:59", "b,y,6,no", "c,x"]
LATER = ["a,x,9,2026-01-02T00:00:00", "z,x,4,2026-02-01T00:00:00"]
SIDES = ["a,mill", "a,mill,hill", "a,dam,lake", "b,pier,", "c,d,hill"]


def figures(df):
    return {tuple(row)[:3]: tuple(row)[3:] for row in df.collect()}


def test_cells_give_all_subtotals_and_take_later_loads(spark, scratch):
    write_table(spark, scratch, "reading_lines", line_table(spark, READINGS))
    write_table(spark, scratch, "side_lines", line_table(spark, SIDES))
    cells, out = scratch + "/cells", scratch + "/out"
    first = figures(cube_jobs.measurement_cube(spark, scratch, cells, out))
    assert len(first) == 14 and first[None, None, None] == (3, 3.0, 2)
    assert first["x", "hill", JAN] == first["x", None, None] == (2, 1.5, 1) and first["y", "", JAN] == (1, 6.0, 1)
    assert sorted(r.line_id for r in spark.read.parquet(out + "_malformed").collect()) == [4, 5]

    sides = line_table(spark, SIDES)
    for _ in range(2):  # a repeated load replaces itself
        cube_jobs.add_cells(cube_jobs.measurement_cells(line_table(spark, LATER), sides), cells, "second")
    grown = figures(cube_jobs.cube(spark, cells))
    assert grown[None, None, None] == (5, 4.4, 3) and grown["x", "hill", JAN] == (3, 4.0, 1) and grown["x", "", FEB] == (1, 4.0, 1)

    with pytest.raises(FileExistsError):
        cube_jobs.measurement_cube(spark, scratch, cells, out)
    assert figures(cube_jobs.measurement_cube(spark, scratch, cells, out, overwrite=True)) == first


def test_cube_equals_exact_figures_but_for_the_allowed_error(spark, data_dir):
    con = duckdb.connect()
    for name in ("reading_lines", "side_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/sf0.1/{name}.parquet'")
    want = {row[:3]: row[3:] for row in con.execute(reference_sql("measurement_cube")).fetchall()}
    got = figures(cube_jobs.measurement_cube(spark, data_dir + "/sf0.1"))
    assert got.keys() == want.keys()
    for key, (n, average, stations) in want.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(average) and abs(got[key][2] - stations) <= max(1, 0.05 * stations)
