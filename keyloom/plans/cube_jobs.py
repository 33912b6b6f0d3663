"""A measurement cube that grows: figures per category, terrain and month, with all subtotals.

Lines are reduced to cells, one per category, terrain and month. A cell holds the
number and the sum of its readings and a sketch of its stations, which can be merged
without counting a station twice. All figures come from the cells, so new lines are added
by writing their own cells; the lines before them are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.plans.common import lines, publish, quarantine_path
from keyloom.session import path_exists, require_free, scratch_path
from keyloom.sources import delimited, sinks
from keyloom.sources import measurements as m

DIMENSIONS = ["category", "terrain", "month"]
# 2^14 registers: the number of stations is off by less than 1% as a rule.
SKETCH_SIZE = 14


def measurement_cells(readings: DataFrame, sides: DataFrame) -> DataFrame:
    """Cells of reading lines: ``category, terrain, month, n, total, stations`` (a sketch).

    The terrain comes from the station's description line with the smallest ``line_id``; it is
    empty without one. Readings without a value or an event time are left out.
    """
    valid = m.valid_measurements(readings, keep=()).where("event_time IS NOT NULL")
    first = delimited.leading_fields(sides, ["station", "site", "terrain"]).groupBy("station").agg(F.min_by("terrain", "line_id").alias("terrain"))
    month = F.to_date(F.date_trunc("month", "event_time"))
    # Reduced by station first, so the join meets a hot station a few times only.
    stations = valid.groupBy("station", "category", month.alias("month")).agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    return (stations.join(first, "station", "left").withColumn("terrain", F.coalesce("terrain", F.lit(""))).groupBy(*DIMENSIONS).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.hll_sketch_agg("station", F.lit(SKETCH_SIZE)).alias("stations")))


def add_cells(cells: DataFrame, path: str, load: str) -> None:
    """Store the cells of one load of lines under ``path``. Loading the same ``load`` again replaces it."""
    cells.write.mode("overwrite").parquet(f"{path}/load={load}")


def cube(spark: SparkSession, path: str) -> DataFrame:
    """All figures from the stored cells: per combination of category, terrain and month, NULL standing for all values."""
    return spark.read.parquet(path).drop("load").cube(*DIMENSIONS).agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("average"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations"))


def measurement_cube(spark: SparkSession, tables_dir: str, cells: str | None = None, out: str | None = None, overwrite: bool = False) -> DataFrame:
    """Readings, averages and numbers of stations by category, terrain and month, with all subtotals.

    The cells are stored under ``cells`` (by default in the working folder), where later loads can be added.
    """
    readings, sides = lines(spark, tables_dir, "reading_lines"), lines(spark, tables_dir, "side_lines", ["line_id", "line"])
    require_free(spark, overwrite, *([cells] if cells else []), *([out, quarantine_path(out)] if out else []))
    if cells and path_exists(spark, cells):
        spark.createDataFrame([], "load string").write.mode("overwrite").parquet(cells)  # all earlier loads go
    cells = cells or scratch_path(spark, "cells")
    add_cells(measurement_cells(readings, sides), cells, "first")
    aside = m.parse_measurements(readings, keep=("line_id", "file")).where(F.col("reason") != m.OK).select("line_id", "file", "reason") if out else None
    return publish(cube(spark, cells), out, overwrite, sinks.write_table, malformed=aside)
