"""Reading several kinds of files as one input whose rows know their kind."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import strip_cr


def tag_by_file_name(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``tag`` from the first rule whose marker the file name contains.

    ``rules`` maps a tag to a substring of the file name; rows matching no rule
    are dropped.
    """
    tag = None
    for name, marker in rules.items():
        cond = F.col("file").contains(marker)
        tag = F.when(cond, F.lit(name)) if tag is None else tag.when(cond, F.lit(name))
    return df.withColumn("tag", tag).where(F.col("tag").isNotNull())


def read_tagged(sources: list[DataFrame], rules: dict[str, str]) -> DataFrame:
    """Union line tables (``line_id, file, line``) and tag each row by file name.

    Output: ``tag, line_id, line`` with the trailing CR removed.
    """
    union = reduce(lambda a, b: a.unionByName(b), [s.select("line_id", "file", "line") for s in sources])
    return tag_by_file_name(union, rules).select("tag", "line_id", strip_cr(F.col("line")).alias("line"))
