"""Jobs over comma-separated measurement lines (``reading_lines``).

Stations are text keys taken exactly as written. Lines without a usable value
are set aside with their line_id, file and reason whenever output is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import full_match, strip_cr
from keyloom.operators import aggregates, counting, ranking
from keyloom.operators.filters import sample_rows
from keyloom.plans.common import lines, publish
from keyloom.session import require_free, scratch_path
from keyloom.sources import measurements as m
from keyloom.sources import sinks

READINGS = "reading_lines"


def _valid(spark: SparkSession, tables_dir: str, keep=("line_id",)) -> DataFrame:
    return m.valid_measurements(lines(spark, tables_dir, READINGS, [*keep, "line"]), keep=tuple(keep))


def _malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.malformed_measurements(lines(spark, tables_dir, READINGS))


def _summary(spark: SparkSession, tables_dir: str, keys: list[str]) -> DataFrame:
    """Summary per group of valid measurements; the table is read once, for the value frequencies."""
    return aggregates.ranged_summary(aggregates.value_histogram(_valid(spark, tables_dir), keys), keys)


def category_line_count(spark: SparkSession, tables_dir: str, out: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    """Lines per second comma field; lines with fewer than two fields are set aside."""
    src = lines(spark, tables_dir, READINGS)
    result = counting.group_count(m.category_fields(src, keep=()), ["category"], "lines")
    return publish(result, out, overwrite, malformed=m.lines_without_category(src))


def field_value_count(spark: SparkSession, tables_dir: str, out: str | None = None,
                      overwrite: bool = False) -> DataFrame:
    """Occurrences of each comma-field text, all positions pooled."""
    fields = counting.piece_rows(lines(spark, tables_dir, READINGS, ["line"]), ",")
    return publish(counting.token_count(fields), out, overwrite)


def routed_token_count(spark: SparkSession, tables_dir: str, buckets: int = 3, out: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """Field-value counts routed to ``buckets`` outputs by token length modulo ``buckets``."""
    counts = counting.token_count(counting.piece_rows(lines(spark, tables_dir, READINGS, ["line"]), ","))
    routed = counts.withColumn("bucket", F.pmod(F.length("token"), F.lit(buckets)).cast("int"))
    return publish(routed, out, overwrite, lambda df, p, o: sinks.write_routed(df, "bucket", p, o))


def read_delimited(spark: SparkSession, tables_dir: str, out: str | None = None,
                   overwrite: bool = False) -> DataFrame:
    """Typed rows of valid measurement lines; event_time NULL unless well formed."""
    result = _valid(spark, tables_dir).select("line_id", "station", "category", "value", "event_time")
    return publish(result, out, overwrite, sinks.write_table, malformed=_malformed(spark, tables_dir) if out else None)


def project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station and numeric value of valid measurement lines."""
    return _valid(spark, tables_dir).select("line_id", "station", "value")


def station_average(spark: SparkSession, tables_dir: str, out: str | None = None,
                    overwrite: bool = False) -> DataFrame:
    """Per station: total, number of valid lines and average."""
    result = aggregates.sum_count_average(_valid(spark, tables_dir), ["station"])
    return publish(result, out, overwrite, malformed=_malformed(spark, tables_dir) if out else None)


def station_min_max_count(spark: SparkSession, tables_dir: str, out: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Per station: smallest and largest value and the true number of valid lines."""
    result = aggregates.min_max_count(_valid(spark, tables_dir), ["station"])
    return publish(result, out, overwrite, malformed=_malformed(spark, tables_dir) if out else None)


def station_median_stddev(spark: SparkSession, tables_dir: str, out: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Per station: exact median and sample standard deviation."""
    result = _summary(spark, tables_dir, ["station"]).select("station", "median", "stddev")
    return publish(result, out, overwrite, malformed=_malformed(spark, tables_dir) if out else None)


def histogram_median_stddev(spark: SparkSession, tables_dir: str, out: str | None = None,
                            overwrite: bool = False) -> DataFrame:
    """Per station median and deviation computed from (value, frequency) pairs.

    The middle values are found range by range, so even a station holding a
    large share of all lines never has all its distinct values in one task.
    """
    result = _summary(spark, tables_dir, ["station"]).select("station", "median", "stddev")
    return publish(result, out, overwrite, malformed=_malformed(spark, tables_dir) if out else None)


def measurement_summary(spark: SparkSession, tables_dir: str, out: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    """One report per station: n, total, average, min, max, exact median, deviation.

    All figures follow from the (value, frequency) pairs of each station, so the
    lines are read once; the median is found range by range, so a hot station is
    split.
    """
    result = _summary(spark, tables_dir, ["station"]).select(
        "station", "n", "total", "average", "min_value", "max_value", "median", "stddev")
    return publish(result, out, overwrite, sinks.write_table,
                   malformed=_malformed(spark, tables_dir) if out else None)


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (station, category): count, average and exact median (found range by range)."""
    keys = ["station", "category"]
    return _summary(spark, tables_dir, keys).select(*keys, "n", "average", "median")


def malformed_line_report(spark: SparkSession, tables_dir: str, out: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Lines per class: ok or the first defect (blank, too_few_fields, bad_value, no_time).

    With an output folder, every non-ok line is written to the quarantine table
    with line_id, file and reason.
    """
    parsed = m.parse_measurements(lines(spark, tables_dir, READINGS), keep=("line_id", "file"))
    result = parsed.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    bad = parsed.where(F.col("reason") != m.OK).select("line_id", "file", "reason") if out else None
    return publish(result, out, overwrite, malformed=bad)


def exact_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct line text: the smallest line_id carrying it and the copy count."""
    src = lines(spark, tables_dir, READINGS, ["line_id", "line"])
    return src.groupBy(strip_cr(F.col("line")).alias("line")).agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"))


def station_daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and event day: number and average of valid timed measurements."""
    valid = _valid(spark, tables_dir).where(F.col("event_time").isNotNull())
    return valid.groupBy("station", F.to_date("event_time").alias("day")).agg(
        F.count("value").alias("n"), F.avg("value").alias("average"))


def sort_by_value(spark: SparkSession, tables_dir: str, out: str | None = None,
                  overwrite: bool = False) -> DataFrame:
    """Stations numbered by ascending average; equal averages by station."""
    avgs = _valid(spark, tables_dir).groupBy("station").agg(F.avg("value").alias("average"))
    ranked = ranking.global_rank(avgs, ["average", "station"], "position").select("position", "station", "average")
    return publish(ranked, out, overwrite, lambda df, p, o: sinks.write_tsv(df.orderBy("position"), p, o))


def top_k_per_group(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per category, the ``k`` stations with the most valid lines."""
    counts = _valid(spark, tables_dir).groupBy("category", "station").agg(F.count(F.lit(1)).alias("lines"))
    top = ranking.top_k_per_group(counts, ["category"], [F.col("lines").desc(), F.col("station").asc()], k)
    return top.select("category", F.col("rank").cast("int"), "station", "lines")


def regex_line_filter(spark: SparkSession, tables_dir: str, pattern: str = ".*101.*",
                      out: str | None = None, overwrite: bool = False) -> DataFrame:
    """Lines the pattern matches in full, duplicates kept."""
    src = lines(spark, tables_dir, READINGS, ["line_id", "line"]).select(
        "line_id", strip_cr(F.col("line")).alias("line"))
    return publish(src.where(full_match(F.col("line"), pattern)), out, overwrite)


def line_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Each line kept independently with probability ``fraction``, decided by seed and line_id."""
    src = lines(spark, tables_dir, READINGS, ["line_id", "file", "line_no", "line"])
    return sample_rows(src, fraction, seed, ["line_id"])


def sample_estimated_group_count(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                                 seed: int = 42) -> DataFrame:
    """Lines per category estimated from a keyed random sample, scaled by 1 / fraction."""
    src = lines(spark, tables_dir, READINGS, ["line_id", "line"])
    sampled = sample_rows(src, fraction, seed, ["line_id"])
    return m.category_fields(sampled, keep=()).groupBy("category").agg(
        (F.count(F.lit(1)) / F.lit(fraction)).alias("estimate"))


def approx_station_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count and approximate median per station from a bounded quantile sketch."""
    return aggregates.approx_median(_valid(spark, tables_dir), ["station"])


def write_delimited_text(spark: SparkSession, tables_dir: str, out: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Write station averages as ``station<TAB>total<TAB>n<TAB>average`` and read them back.

    Stations containing a tab, CR or LF cannot be written as one field and are
    set aside. Doubles are written with round-trip precision. ``out`` defaults to a
    new folder in the shared working folder.
    """
    out = (out or scratch_path(spark, "station-averages")).rstrip("/")
    require_free(spark, overwrite, out, out + "_unwritable")
    stats = aggregates.sum_count_average(_valid(spark, tables_dir), ["station"])
    unsafe = F.col("station").rlike("[\t\r\n]")
    sinks.write_table(stats.where(unsafe), out + "_unwritable", overwrite)
    sinks.write_tsv(stats.where(~unsafe), out, overwrite)
    back = spark.read.option("lineSep", "\n").text(out)
    f = F.split(F.col("value"), "\t", -1)
    return back.select(
        F.get(f, 0).alias("station"), F.get(f, 1).cast("double").alias("total"),
        F.get(f, 2).cast("bigint").alias("n"), F.get(f, 3).cast("double").alias("average"))


