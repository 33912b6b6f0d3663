"""Multinomial naive Bayes text classification with add-one smoothing.

Training counts tokens per class once, with partial aggregation; all figures of
the model follow from those counts. The model is a table of (label, token,
log_prob): one prior row per label (token NULL) and one likelihood row per
(label, training token), tokens never seen with a label included. Scoring joins
each document's token counts to the model, so documents are scored in parallel
and no document's tokens are gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.session import materialize


def _each(rows: DataFrame, column: str) -> Column:
    """All values of a table of classes, one output row each, for every row they are selected with."""
    return F.explode(rows.agg(F.collect_list(column)).scalar())


def train(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Model rows from labeled documents.

    ``docs``: (doc_id, label) of training documents, one row per document
    (repeated rows count each time). ``tokens``: (doc_id, label, token) token
    occurrences of those documents.
    """
    counts = materialize(tokens.groupBy("label", "token").agg(F.count(F.lit(1)).alias("n")), "class-tokens")
    classes = materialize(docs.groupBy("label").agg(F.count(F.lit(1)).alias("docs")), "classes")
    vocabulary = counts.select("token").distinct()
    totals = counts.groupBy("label").agg(F.sum("n").alias("total"))
    likelihood = (vocabulary.select("token", _each(classes, "label").alias("label"))
                  .join(counts, ["label", "token"], "left").join(totals, "label", "left")
                  .select("label", "token", F.log(
                      (F.coalesce("n", F.lit(0)) + 1) / (F.coalesce("total", F.lit(0)) + vocabulary.agg(F.count("*")).scalar()))
                      .alias("log_prob")))
    prior = classes.select("label", F.lit(None).cast("string").alias("token"),
                           F.log(F.col("docs") / classes.agg(F.sum("docs")).scalar()).alias("log_prob"))
    return prior.unionByName(likelihood).withColumn("label", F.col("label").cast("int"))


def predict(model: DataFrame, tokens: DataFrame, docs: DataFrame) -> DataFrame:
    """Best label and its score for each document in ``docs`` (doc_id).

    ``tokens``: (doc_id, token) occurrences. Tokens outside the model are
    ignored; a document without known tokens is scored by the priors. Ties go
    to the smaller label (scores are compared after rounding to 1e-9, so the
    order of floating-point summation cannot flip a tie).
    """
    model = materialize(model, "model")
    priors = model.where("token IS NULL").select(F.struct("label", "log_prob").alias("prior"))
    counts = tokens.groupBy("doc_id", "token").agg(F.count(F.lit(1)).alias("n"))
    scored = (counts.join(model.where("token IS NOT NULL"), "token")
              .groupBy("doc_id", "label").agg(F.sum(F.col("n") * F.col("log_prob")).alias("words")))
    full = (docs.select("doc_id", _each(priors, "prior").alias("prior")).select("doc_id", "prior.label", "prior.log_prob")
            .join(scored, ["doc_id", "label"], "left")
            .withColumn("score", F.col("log_prob") + F.coalesce("words", F.lit(0.0))))
    best = full.groupBy("doc_id").agg(
        F.max(F.struct(F.round("score", 9).alias("s"), (-F.col("label")).alias("nl"), F.col("score").alias("v"))).alias("_b"))
    return best.select("doc_id", (-F.col("_b.nl")).cast("int").alias("predicted"), F.col("_b.v").alias("score"))
