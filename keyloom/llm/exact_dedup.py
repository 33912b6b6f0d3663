"""Exact duplicate removal by radix partitioning on the text's own bytes.

Texts count as equal when they are identical after deleting ASCII white space.
The bytes themselves decide, never a digest: documents are split by where their
text ends and by its first bytes, then every group that still holds more than
one document is split again by its next bytes, a wider stretch each time, until
it holds a single document or its text has ended. The number of rounds grows
with the logarithm of the longest text that has a near twin.

A group of copies may hold a third of all rows: counting is combined before
each shuffle, and members find their group by an ordinary equality join, whose
crowded partitions adaptive execution splits. It can do so because the groups are
written before the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.session import materialize
from keyloom.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FIRST_BYTES = 64
WIDENING = 32


def equal_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    One row per input row: ``row`` (a number of its own), ``doc_id``, ``n_chars``
    (code points of the original text), ``text_sha256`` (of the normalized text, for reports only) and
    ``twin_group`` (null for a text that no other row has). A null text counts
    as empty, and all empty texts are equal. Repeated rows are copies like any
    others; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    body = F.encode(F.regexp_replace(text, WHITE_SPACE, ""), "UTF-8")
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.char_length(text).cast("long").alias("n_chars"), body.alias("body"),
    ).withColumn("n_bytes", F.octet_length("body")).withColumn("digit", F.substring("body", 1, FIRST_BYTES))

    # First split: where the text ends, and its first bytes.
    shared = rows.groupBy("n_bytes", "digit").count().filter("count > 1").select("n_bytes", "digit", F.lit(True).alias("shared"))
    shared = materialize(shared, "radix-groups")
    # A merge join at every size: what it shuffles grows in proportion, and crowded partitions are split.
    split = rows.join(shared.hint("merge"), ["n_bytes", "digit"], "left")
    ended = F.col("n_bytes") <= FIRST_BYTES
    split = split.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars",
        F.sha2("body", 256).alias("text_sha256"), "n_bytes",
        F.when(F.col("shared"), F.col("digit")).alias("prefix"),
        F.when(F.col("shared") & ~ended, F.expr(f"substring(body, {FIRST_BYTES + 1})")).alias("rest"))
    split = materialize(split, "radix")

    kept = ["row", "doc_id", "n_chars", "text_sha256"]
    # Texts that ended within the first bytes: the prefix is the whole text.
    alone = split.filter("prefix IS NULL").select(*kept, F.lit(None).cast("long").alias("twin_group"))
    short = split.filter("prefix IS NOT NULL AND rest IS NULL")
    names = materialize(short.groupBy("prefix").agg(F.min("row").alias("twin_group")), "radix-groups")
    done = [alone, short.join(names, "prefix").select(*kept, "twin_group")]

    live = split.filter("rest IS NOT NULL").withColumn("parent", F.concat(F.col("n_bytes").cast("string").cast("binary"), F.lit(":").cast("binary"), "prefix"))
    live, offset, width = live.drop("prefix"), FIRST_BYTES, FIRST_BYTES * WIDENING
    while not live.isEmpty():
        digits = live.withColumn("digit", F.expr(f"substring(rest, 1, {width})"))
        groups = digits.groupBy("parent", "digit").agg(F.min("row").alias("twin_group"), F.count("*").alias("size"))
        groups = materialize(groups, "radix-groups")
        over = F.col("n_bytes") <= offset + width
        split = digits.join(groups, ["parent", "digit"]).select(
            *kept, "n_bytes", F.when(F.col("size") > 1, F.col("twin_group")).alias("twin_group"),
            F.when((F.col("size") > 1) & ~over, F.expr(f"substring(rest, {width + 1})")).alias("rest"))
        split = materialize(split, "radix")
        done.append(split.filter("rest IS NULL").select(*kept, "twin_group"))
        live = split.filter("rest IS NOT NULL").withColumn("parent", F.col("twin_group").cast("string").cast("binary")).drop("twin_group")
        offset, width = offset + width, width * WIDENING
    return reduce(DataFrame.unionByName, done)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every document which copy of its text stays.

    Of equal texts the row with the most code points in the original text stays,
    then the smallest id (a null id comes last); of rows that repeat each other
    entirely, one stays. One row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``. An empty table gives an empty result.
    """
    rows = equal_text_groups(docs, id_col, text_col)
    twins = rows.filter("twin_group IS NOT NULL")
    order = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    best = twins.groupBy("twin_group").agg(F.count("*").alias("group_size"), F.min(order).alias("best"))
    best = materialize(best.select("twin_group", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")), "best")
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return (twins.join(best, "twin_group").withColumn("kept", F.col("row") == F.col("keep_row")).select(columns)
            .unionByName(rows.filter("twin_group IS NULL")
                         .select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                 F.lit(True).alias("kept"), "text_sha256")))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates of the ``documents`` table, one row per document."""
    return exact_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
