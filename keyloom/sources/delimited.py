"""Positional readers for tab- and comma-separated line tables.

Each reader returns the parsed rows; a matching ``*_malformed`` function gives
the lines it skipped with ``line_id`` and a reason, so jobs can set them aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.parse import to_double
from keyloom.functions.text import after_first, before_first, split_all, strip_cr


def key_value(lines: DataFrame, sep: str = ",", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Split each line at its first separator into ``key`` and ``rest``.

    Lines without the separator, blank lines included, are dropped.
    """
    line = strip_cr(F.col("line"))
    return (
        lines.select(*keep, line.alias("_l"))
        .where(F.instr("_l", sep) > 0)
        .select(*keep, before_first("_l", sep).alias("key"), after_first("_l", sep).alias("rest"))
    )


def key_value_malformed(lines: DataFrame, sep: str = ",") -> DataFrame:
    line = strip_cr(F.col("line"))
    return lines.where(F.instr(line, sep) == 0).select(
        "line_id", F.when(line == "", "blank").otherwise("no_separator").alias("reason")
    )


def field_pairs(lines: DataFrame, first: str, second: str, sep: str = "\t",
                keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """First and second fields of lines with at least two fields; others dropped."""
    f = split_all(strip_cr(F.col("line")), sep)
    return (
        lines.select(*keep, f.alias("_f"))
        .where(F.size("_f") >= 2)
        .select(*keep, F.get(F.col("_f"), 0).alias(first), F.get(F.col("_f"), 1).alias(second))
    )


def leading_fields(lines: DataFrame, names: list[str], sep: str = ",", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The first fields of lines that have at least as many as ``names``; others dropped."""
    return (lines.select(*keep, split_all(strip_cr(F.col("line")), sep).alias("_f")).where(F.size("_f") >= len(names))
            .select(*keep, *[F.get("_f", F.lit(n)).alias(name) for n, name in enumerate(names)]))


def too_short(lines: DataFrame, fields: int, sep: str = ",") -> DataFrame:
    """Lines with fewer than ``fields`` fields, with ``line_id`` and a reason."""
    line = strip_cr(F.col("line"))
    return lines.where(F.size(split_all(line, sep)) < fields).select(
        "line_id", F.when(line == "", "blank").otherwise("too_few_fields").alias("reason"))


def edges(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``child<TAB>parent`` lines where both names exist and are non-empty."""
    return field_pairs(lines, "child", "parent", "\t", keep).where(
        (F.col("child") != "") & (F.col("parent") != "")
    )


def edges_malformed(lines: DataFrame) -> DataFrame:
    f = split_all(strip_cr(F.col("line")), "\t")
    bad = (F.size(f) < 2) | (F.get(f, 0) == "") | (F.get(f, 1) == "")
    return lines.where(bad).select(
        "line_id", F.when(F.size(f) < 2, "too_few_fields").otherwise("empty_name").alias("reason")
    )


def _point_parts(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    line = strip_cr(F.col("line"))
    return lines.select(*keep, line.alias("_l")).select(
        *keep,
        before_first("_l", ",").alias("label"),
        split_all(after_first("_l", ","), ",").alias("_c"),
    )


def points(lines: DataFrame, dims: int = 2, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``label,x1,..,xn`` lines with exactly ``dims`` numeric coordinates.

    Output: ``keep`` columns, ``label`` and ``x0`` .. ``x{dims-1}`` as doubles.
    """
    df = _point_parts(lines, keep)
    coords = [to_double(F.get(F.col("_c"), i)).alias(f"x{i}") for i in range(dims)]
    ok = F.col("label").isNotNull() & (F.size("_c") == dims)
    parsed = df.where(ok).select(*keep, "label", *coords)
    all_numbers = reduce(lambda a, b: a & b, [F.col(f"x{i}").isNotNull() for i in range(dims)])
    return parsed.where(all_numbers)


def points_malformed(lines: DataFrame, dims: int = 2) -> DataFrame:
    df = _point_parts(lines, ("line_id",))
    bad_number = reduce(lambda a, b: a | b, [to_double(F.get(F.col("_c"), i)).isNull() for i in range(dims)])
    reason = (
        F.when(F.col("label").isNull(), "no_separator")
        .when(F.size("_c") != dims, "wrong_dimensions")
        .when(bad_number, "bad_coordinate")
    )
    return df.select("line_id", reason.alias("reason")).where(F.col("reason").isNotNull())
