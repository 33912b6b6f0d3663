"""Prepare the ``documents`` table for language-model training, stage by stage.

Toxic documents go first, then exact and near copies; secrets in what is left are
masked, and the result is packed into training sequences with their token ids. Each
stage reads what the stage before it wrote. With a working folder of its own, a run that
was stopped goes on after its last finished stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.exact_dedup import exact_duplicates
from keyloom.llm.packing import pack_documents
from keyloom.llm.secrets import redact_secrets
from keyloom.llm.simhash import near_duplicates
from keyloom.llm.toxicity import drop_toxic, fit_toxicity, held_out
from keyloom.session import materialize, path_exists
from keyloom.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the ``labels`` table does not find toxic."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]).filter(~held_out(F.col("doc_id")))
    return drop_toxic(docs, fit_toxicity(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text, the one with the longest original text."""
    kept = exact_duplicates(docs).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    # Rows that repeat id and text are copies too; the join has already brought them together.
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component, the one with the smallest id."""
    first = near_duplicates(docs).filter("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["kept_id"]), "left_semi")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked and ``n_chars`` brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of at most 4096; the vocabulary lies in the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result.

    Every stage's result is written to the folder ``work`` and stays there; stages that an earlier run
    finished in it are not repeated, so use a new folder for new documents. By default
    the results lie in the shared working folder, which is removed when the process ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if work is None:
            docs = materialize(stage(spark, docs, sf_dir), f"stage-{name}")
            continue
        # An attempt has a folder of its own; the note that names it is written when it is complete.
        note = f"{work}/{name}-finished"
        if not path_exists(spark, note) or not (finished := spark.read.text(note).head(1)):
            attempt = f"{work}/{name}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(attempt)
            finished = spark.createDataFrame([(attempt,)], "value string")
            finished.write.mode("append").text(note)
            finished = finished.head(1)
        docs = spark.read.parquet(finished[0].value)
    return docs
