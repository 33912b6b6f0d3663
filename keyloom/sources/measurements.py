"""Comma-separated measurement lines: ``station,category,value,event_time``.

Parsing is positional with no quoting; keys stay exactly as written. Each line
gets the first defect that applies, so valid rows and set-aside rows come from
one pass over the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.parse import to_double, to_local_timestamp
from keyloom.functions.text import split_all, strip_cr

# Line classes, in the order they are tested.
BLANK = "blank"
TOO_FEW_FIELDS = "too_few_fields"
BAD_VALUE = "bad_value"
NO_TIME = "no_time"
OK = "ok"

# Classes whose lines carry a usable station and value.
VALUE_CLASSES = (OK, NO_TIME)


def _with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is worked out once per row.

    Spark moves filters below plain columns and repeats their expressions there, so a line would be split
    again for every condition. It doesn't look into the one-element array.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _with_value(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, ``line`` (trailing CR removed), its fields ``_f`` and the ``value`` in the third one."""
    df = _with_once(lines.select(*keep, strip_cr(F.col("line")).alias("line")), "_f", split_all(F.col("line"), ","))
    return _with_once(df, "value", to_double(F.get(F.col("_f"), 2)))


def _value_defect() -> Column:
    """The first defect that leaves a line without a usable value, else NULL."""
    return (
        F.when(F.col("line") == "", F.lit(BLANK))
        .when(F.size("_f") < 3, F.lit(TOO_FEW_FIELDS))
        .when(F.col("value").isNull(), F.lit(BAD_VALUE))
    )


def parse_measurements(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed fields plus a ``reason`` for every input line.

    Output columns: ``keep`` columns, ``line`` (trailing CR removed), ``station``,
    ``category``, ``value`` (double or NULL), ``event_time`` (timestamp_ntz or
    NULL) and ``reason``.
    """
    df = _with_once(_with_value(lines, keep), "event_time", to_local_timestamp(F.get(F.col("_f"), 3)))
    return df.select(
        *keep,
        "line",
        F.get(F.col("_f"), 0).alias("station"),
        F.get(F.col("_f"), 1).alias("category"),
        "value",
        "event_time",
        F.coalesce(_value_defect(), F.when(F.col("event_time").isNull(), F.lit(NO_TIME)).otherwise(F.lit(OK))).alias("reason"),
    )


def valid_measurements(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lines with at least three fields and a numeric third field.

    Validity needs only the field count and the value, so the timestamp is
    parsed only when a caller selects ``event_time``.
    """
    parts = _with_once(lines.select(*keep, "line"), "_f", split_all(strip_cr(F.col("line")), ","))
    return (
        _with_once(parts.where(F.size("_f") >= 3), "value", to_double(F.get(F.col("_f"), 2)))
        .where(F.col("value").isNotNull())
        .select(
            *keep,
            F.get(F.col("_f"), 0).alias("station"),
            F.get(F.col("_f"), 1).alias("category"),
            "value",
            to_local_timestamp(F.get(F.col("_f"), 3)).alias("event_time"),
        )
    )


def malformed_measurements(lines: DataFrame) -> DataFrame:
    """Lines without a usable value, with ``line_id``, ``file`` and ``reason``; times aren't parsed for it."""
    return (
        _with_value(lines, ("line_id", "file"))
        .select("line_id", "file", _value_defect().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def category_fields(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The second comma field of lines that have at least two fields."""
    fields = split_all(strip_cr(F.col("line")), ",")
    return (
        lines.select(*keep, fields.alias("_f"))
        .where(F.size("_f") >= 2)
        .select(*keep, F.get(F.col("_f"), 1).alias("category"))
    )


def lines_without_category(lines: DataFrame) -> DataFrame:
    """Lines with fewer than two comma fields, set aside with a reason."""
    fields = split_all(strip_cr(F.col("line")), ",")
    return lines.where(F.size(fields) < 2).select(
        "line_id", "file", F.lit(TOO_FEW_FIELDS).alias("reason")
    )
