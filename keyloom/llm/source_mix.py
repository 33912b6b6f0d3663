"""Mix the sources of a corpus in given proportions.

The mix is as large as the corpus. Each source has a weight and gets its share of all
words, but at most three times its own words; what it can't take goes to the others.
A source that gets 2.3 times its words gives two whole copies of every document for
certain, and the rest is drawn by Pareto order sampling: every document has inclusion
odds, which grow with its length, and the documents are ranked by random odds divided
by inclusion odds. The first ones that fill the rest are taken, so its size is fixed
although the draw is random and the chances are unequal.

The random numbers come from the documents themselves, so every run draws alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.hashing import uniform01
from keyloom.operators.ordered import in_blocks, running_total
from keyloom.session import materialize
from keyloom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SEED = 11


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target``, the words each source gives to the mix, to ``source`` and ``source_size``.

    The weights go round over the sources in code point order, null last. Sources reach
    their limit in the order of limit by weight: all before the first one that stays under it.
    """
    limit = F.col("source_size") * most_copies
    numbered = in_blocks(sources, [F.col("source").asc_nulls_last()]).drop("block")
    weighted = (numbered.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), (F.col("position") - 1) % len(weights)))
                .withColumnRenamed("position", "number").withColumn("limit", limit).withColumn("fullness", F.col("limit") / F.col("weight")))
    placed = running_total(in_blocks(weighted, ["fullness", "number"]), [], {"limits": "limit", "weights": "weight"})
    placed = materialize(placed, "sources")
    words, weight = placed.agg(F.sum("source_size"), F.sum("weight")).first()
    # The words per unit of weight that are left when all sources before this one are full.
    level = (F.lit(words) - F.col("limits") + F.col("limit")) / (F.lit(weight) - F.col("weights") + F.col("weight"))
    level = placed.where(level <= F.col("fullness")).agg(F.min_by(level, "position")).first()[0] or 0.0
    return placed.select("source", "source_size", F.least(F.col("weight") * level, "limit").cast("double").alias("target"), "number")


def pareto_order(luck: Column, chance: Column) -> Column:
    """Random odds divided by inclusion odds: 0 for what is certain, infinite for what is impossible."""
    return (F.when(chance >= 1, 0.0).when(chance <= 0, float("inf"))
            .otherwise(luck / (1 - luck) * (1 - chance) / chance))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = SEED,
                text_col: str = "text", preference: Column | None = None) -> DataFrame:
    """How often the mix takes each document.

    One row per input row: ``doc_id, source, size`` (words), ``source_size``, ``target`` and
    ``copies``, a whole number up to ``most_copies``. ``preference`` (by default the logarithm of the
    size) sets the inclusion odds within a source; it may use ``doc_id``, ``source`` and ``size``.
    A null text has no words and is drawn by chance only if nothing else fits; repeated rows
    are documents of their own. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = materialize(docs.select(
        "doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"),
        uniform01(seed, F.col("doc_id"), text).alias("luck"), F.monotonically_increasing_id().alias("row")), "sizes")
    sized = sized.withColumn("preference", F.log1p("size") if preference is None else preference)
    sources = materialize(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("preference")).alias("pull")), "sources")
    targets = source_targets(sources.drop("pull"), weights, most_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (sources.select(F.col("source").alias("of"), "pull").join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
            .withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    plan = materialize(plan, "plan")

    chance = F.col("preference") * F.col("rest") / F.nullif("pull", F.lit(0.0))
    planned = (sized.join(plan, sized["source"].eqNullSafe(plan["of"]))
               .withColumn("turn", pareto_order(F.col("luck"), F.coalesce(chance, F.lit(0.0)))).drop("of", "pull"))
    drawn = running_total(in_blocks(planned, ["number", "turn", "luck", "row"]), ["number"], {"filled": "size"})
    fits = F.col("filled") <= F.col("rest")
    drawn = materialize(drawn.withColumn("fits", fits), "drawn")
    # What is still missing is smaller than the next document; the one closest to it in size completes the source.
    missing = drawn.groupBy("number").agg((F.first("rest") - F.coalesce(F.max(F.when(F.col("fits"), F.col("filled"))), F.lit(0))).alias("missing"))
    missing = materialize(missing, "missing")
    miss = F.abs(F.col("size") - F.col("missing"))
    last = (drawn.where("NOT fits").join(missing, "number").where(miss < F.col("missing"))
            .groupBy("number").agg(F.min_by("row", F.struct(miss, "turn", "row")).alias("last")))
    last = materialize(last, "last")
    taken = F.col("fits") & (F.col("rest") > 0) | F.coalesce(F.col("row") == F.col("last"), F.lit(False))
    return drawn.join(last, "number", "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + taken.cast("int")).cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table mixed by source: per document the words that the mix takes, repeats counted."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"]))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
