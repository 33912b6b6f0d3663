"""Joins of measurement, description, organization and city lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.filters import below, chain
from keyloom.plans.common import lines, publish, quarantine_path
from keyloom.session import require_free, scratch_path
from keyloom.sources import delimited, sinks, sorted_file
from keyloom.sources import measurements as m
from keyloom.sources.tables import read_table
from keyloom.sources.tagged import read_tagged as tag_sources

READINGS = "reading_lines"
SIDE = "side_lines"
ORGS = "org_lines"
CITIES = "city_lines"
# File-name markers of the two kinds of registry files.
REGISTRY_KINDS = {"org": "orgs", "city": "cities"}


def read_key_value(spark: SparkSession, tables_dir: str, out: str | None = None,
                   overwrite: bool = False) -> DataFrame:
    """Side lines split at the first comma into key and rest."""
    src = lines(spark, tables_dir, SIDE, ["line_id", "line"])
    result = delimited.key_value(src, ",")
    return publish(result, out, overwrite, sinks.write_table,
                   malformed=delimited.key_value_malformed(src, ",") if out else None)


def read_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organization and city lines as one input tagged 'org' or 'city' by file name."""
    return tag_sources([lines(spark, tables_dir, ORGS), lines(spark, tables_dir, CITIES)], REGISTRY_KINDS)


def reduce_side_join(spark: SparkSession, tables_dir: str, out: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """Reading lines joined to side lines on the text before the first comma.

    Inner and many-to-many. Both sides may grow, so Spark decides by their size
    whether to send one to every task or to shuffle both; then adaptive execution
    splits a hot station's partition.
    """
    left_src = lines(spark, tables_dir, READINGS, ["line_id", "line"])
    right_src = lines(spark, tables_dir, SIDE, ["line_id", "line"])
    left = delimited.key_value(left_src).select(
        F.col("line_id").alias("left_line_id"), "key", F.col("rest").alias("left_rest"))
    right = delimited.key_value(right_src).select(
        F.col("line_id").alias("right_line_id"), "key", F.col("rest").alias("right_rest"))
    result = left.join(right, "key").select("left_line_id", "right_line_id", "key", "left_rest", "right_rest")
    malformed = _malformed_sides(left_src, right_src) if out else None
    return publish(result, out, overwrite,
                   lambda df, p, o: sinks.write_text(df.select(F.concat(
                       F.col("key"), F.lit("\t"), F.col("left_rest"), F.lit(","), F.col("right_rest")
                   ).alias("value")), p, o),
                   malformed=malformed)


def key_range_lookup_join(spark: SparkSession, tables_dir: str, descriptions: str | None = None, out: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Reading lines joined to side lines through a key-sorted file of the side lines.

    The file is written to ``descriptions`` (by default to the working folder). Only the
    parts of it that can hold a key of the readings are read, which pays when a few
    readings meet a large file of descriptions.
    """
    left_src, right_src = (lines(spark, tables_dir, name, ["line_id", "line"]) for name in (READINGS, SIDE))
    malformed = _malformed_sides(left_src, right_src) if out else None
    if out:
        require_free(spark, overwrite, out, quarantine_path(out))
    descriptions = descriptions or scratch_path(spark, "descriptions")
    right = delimited.key_value(right_src).select("key", F.col("line_id").alias("right_line_id"), F.col("rest").alias("right_rest"))
    sorted_file.write_sorted(right, "key", descriptions, overwrite)
    left = delimited.key_value(left_src).select(F.col("line_id").alias("left_line_id"), "key", F.col("rest").alias("left_rest"))
    result = sorted_file.lookup_join(left, descriptions, "key").select("left_line_id", "right_line_id", "key", "left_rest", "right_rest")
    return publish(result, out, overwrite, sinks.write_table, malformed=malformed)


def _malformed_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Lines of both inputs without a separator, with ``line_id``, ``reason`` and ``side``."""
    return delimited.key_value_malformed(left).withColumn("side", F.lit("left")).unionByName(
        delimited.key_value_malformed(right).withColumn("side", F.lit("right")))


def _orgs_and_cities(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    tagged = read_tagged(spark, tables_dir)
    orgs = delimited.field_pairs(tagged.where(F.col("tag") == "org"), "org", "city_id", "\t").withColumnRenamed(
        "line_id", "org_line_id")
    cities = delimited.field_pairs(tagged.where(F.col("tag") == "city"), "city_id", "city", "\t").withColumnRenamed(
        "line_id", "city_line_id")
    return orgs, cities


def _org_pairs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    orgs = delimited.field_pairs(lines(spark, tables_dir, ORGS, ["line_id", "line"]), "org", "city_id", "\t")
    cities = delimited.field_pairs(lines(spark, tables_dir, CITIES, ["line_id", "line"]), "city_id", "city", "\t")
    return orgs.withColumnRenamed("line_id", "org_line_id"), cities.withColumnRenamed("line_id", "city_line_id")


def org_city_join(spark: SparkSession, tables_dir: str, out: str | None = None,
                  overwrite: bool = False) -> DataFrame:
    """Organizations with their city name; unmatched rows on either side drop out.

    Both files are read as one tagged input. The city file has a fixed size and is
    sent whole to every task, so the hot city does not skew a shuffle.
    """
    orgs, cities = _orgs_and_cities(spark, tables_dir)
    result = orgs.join(F.broadcast(cities.select("city_id", "city")), "city_id")
    return publish(result.select("org_line_id", "org", "city_id", "city"), out, overwrite)


def broadcast_key_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every organization line with matching city names, NULL when none match.

    The city side is sent whole to every task; the organization side is not
    shuffled.
    """
    orgs, cities = _org_pairs(spark, tables_dir)
    result = orgs.join(F.broadcast(cities.select("city_id", "city")), "city_id", "left")
    return result.select("org_line_id", "org", "city_id", "city")


def org_city_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organizations and cities by id, keeping unmatched rows of both sides.

    The fixed-size city file goes to every organization, so the hot city is never
    gathered; the cities whose id no organization has are added after that.
    """
    orgs, cities = _org_pairs(spark, tables_dir)
    columns = ["org_line_id", "city_line_id", "org", "city_id", "city"]
    matched = orgs.join(F.broadcast(cities), "city_id", "left").select(columns)
    lone = cities.join(orgs.select("city_id").distinct(), "city_id", "left_anti")
    return matched.unionByName(lone, allowMissingColumns=True).select(columns)


def org_count_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct organization names and (org line, city line) pairs per (city_id, city).

    Org lines are first reduced to (city_id, org, lines) and repeated city lines to
    one with their number, so neither a hot city nor a city listed twice counts an
    organization again.
    """
    orgs, cities = _org_pairs(spark, tables_dir)
    per_org = orgs.groupBy("city_id", "org").agg(F.count(F.lit(1)).alias("_lines"))
    listed = cities.groupBy("city_id", "city").agg(F.count(F.lit(1)).alias("_copies"))
    return per_org.join(F.broadcast(listed), "city_id").groupBy("city_id", "city").agg(
        F.count(F.lit(1)).alias("orgs"), F.sum(F.col("_lines") * F.col("_copies")).alias("org_lines"))


def station_side_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid measurements summarized by the terrain of each station's description lines.

    Readings are pre-aggregated per station before the join, so a hot station
    contributes one row whatever its number of lines.
    """
    valid = m.valid_measurements(lines(spark, tables_dir, READINGS, ["line_id", "line"]))
    per_station = valid.groupBy("station").agg(F.count("value").alias("_n"), F.sum("value").alias("_sum"))
    f = F.split(F.regexp_replace(F.col("line"), "\r\\z", ""), ",", -1)
    side = (lines(spark, tables_dir, SIDE, ["line"]).select(f.alias("_f")).where(F.size("_f") >= 3)
            .select(F.get(F.col("_f"), 0).alias("station"), F.get(F.col("_f"), 2).alias("terrain")))
    j = per_station.join(side, "station")
    return j.groupBy("terrain").agg(
        F.countDistinct("station").alias("stations"),
        F.sum("_n").alias("readings"),
        (F.sum("_sum") / F.sum("_n")).alias("average"),
    )


def chained_key_filter(spark: SparkSession, tables_dir: str, bound: int = 5) -> DataFrame:
    """Two chained stages each keeping records with rec_key below ``bound``, in one job."""
    kv = read_table(spark, tables_dir, "kv_records", ["rec_key", "rec_value"])
    return chain(kv, below("rec_key", bound), below("rec_key", bound))
