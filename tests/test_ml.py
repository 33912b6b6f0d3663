import math
import random

from pyspark.sql import functions as F

from keyloom.operators import counting, naive_bayes


def test_naive_bayes_scores_match_hand_computation(spark):
    docs = spark.createDataFrame(
        [(1, "good dog", 0), (2, "stupid dog", 1), (3, "nice park", 0), (4, "garbage stupid", 1),
         (5, "good park", 0), (6, "garbage food", 1)], "doc_id bigint, text string, label int")
    toks = counting.whitespace_token_rows(docs, keep=("doc_id", "label"), col="text")
    model = naive_bayes.train(docs.select("doc_id", "label"), toks)
    assert model.where(F.col("token").isNotNull()).count() == 2 * 7
    test = spark.createDataFrame([(9, "garbage stupid"), (10, "unknown")], "doc_id bigint, text string")
    pred = {r.doc_id: (r.predicted, r.score) for r in naive_bayes.predict(
        model, counting.whitespace_token_rows(test, keep=("doc_id",), col="text"), test.select("doc_id")).collect()}
    assert pred[9][0] == 1 and math.isclose(pred[9][1], -3.625821, rel_tol=1e-6)
    assert pred[10] == (0, math.log(0.5))
