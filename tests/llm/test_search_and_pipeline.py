"""Exact vector search against brute force, and the corpus pipeline from end to end."""

import math
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from keyloom.llm import vector_search
from tests.conftest import write_table


def test_tree_search_equals_brute_force():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-500, 500, (900, 6)), np.repeat(rng.integers(-9, 9, (1, 6)), 300, axis=0)])
    tree = vector_search.build_tree(np.arange(1200), vectors, leaf_vectors=16)
    queries, names = vectors[::50], np.arange(0, 1200, 50)
    for number, ids, scores in vector_search.search_tree(tree, queries, names, 10, np.full(len(queries), vector_search.NO_SCORE)):
        every = vectors @ queries[number]
        want = [i for i in np.lexsort((np.arange(1200), -every)) if i != names[number]][:10]
        assert ids.tolist() == want and scores.tolist() == every[want].tolist()


def test_top_k_over_shards_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 60)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    rnd = random.Random(2)
    rows = [(i, [rnd.choice([-0.5, 0.25, rnd.random()]) for _ in range(4)]) for i in range(300)]
    rows += [(400, None), (500, [1.0, None, 0.0, 0.0]), (600, [1.0, math.nan, 0.0, 0.0]), (700, [math.inf] * 4), (800, [0.5]), (None, [1.0] * 4)]
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    table = spark.createDataFrame([(i, v, "r") for i, v in rows], "vec_id bigint, embedding array<double>, row string")
    got = sorted(map(tuple, vector_search.exact_top_k(table, table.where("vec_id % 100 = 0"), k=5).collect()))
    want = []
    for q in (i for i in whole if i % 100 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(want)
    assert vector_search.exact_top_k(table.limit(0), table.limit(0)).count() == 0


def test_repeated_queries_each_get_all_matches(spark):
    table = spark.createDataFrame([(i, [float(i)]) for i in range(1, 8)], "vec_id bigint, embedding array<double>")
    query = table.where("vec_id = 1")
    got = sorted((r.rank, r.vec_id) for r in vector_search.exact_top_k(table, query.union(query), k=4).collect())
    assert got == [(rank, 8 - rank) for rank in range(1, 5) for _ in range(2)]


def test_query_blocks_are_not_repeated_per_shard(spark, monkeypatch, capsys):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 5)
    table = spark.range(40).selectExpr("id AS vec_id", "array(CAST(id AS double)) AS embedding")
    found = vector_search.exact_top_k(table, table.where("vec_id % 10 = 0"), k=3)
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "MapInPandas" in plan and "explode" not in plan
    assert found.count() == 12


def test_pipeline_keeps_clean_documents_once(spark, scratch):
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice(["ta", "mo", "ri", "se", "lu", "ven"]) for _ in range(3))
    text = lambda n: [word() for _ in range(n)]
    insult = lambda words: " ".join([*words, "grobnik", *words[:3], "klotzak", "zwulfer"])  # made-up insults
    docs = [(i, insult(text(20)) if i % 5 == 0 else " ".join(text(40))) for i in range(300)]
    toxic = {i for i, _ in docs if i % 5 == 0}
    body = text(400)
    docs += [(1000, " ".join(body)), (1001, "  ".join(body)), (1002, " ".join([*body[:-1], "changed"])), (1003, None),
             (1004, "made up: password=abcdefgh12345 end")]
    write_table(spark, scratch, "documents", spark.createDataFrame(
        [(i, t, "en", "s", len(t or "")) for i, t in docs], "doc_id bigint, text string, lang string, source string, n_chars bigint"))
    write_table(spark, scratch, "labels", spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)], "doc_id bigint, quality int, toxic int"))
    rows, seen = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, rows = rows.columns, stage(spark, rows, scratch)
        assert rows.columns == columns
        seen[name] = {r.doc_id: r for r in rows.collect()}
    assert not toxic & set(seen["toxicity"]) and len(seen["toxicity"]) == len(docs) - len(toxic)
    assert {1000, 1001} & set(seen["exact_dedup"]) == {1001}
    assert len({1001, 1002} & set(seen["near_dedup"])) == 1
    masked = seen["secrets"][1004]
    assert masked.text == "made up: [SECRET] end" and masked.n_chars == len(masked.text)
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(seen["secrets"])
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in packed.collect())


def test_pipeline_goes_on_where_it_stopped(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(5)], "doc_id bigint, text string")
    write_table(spark, scratch, "documents", docs)
    calls, broken = [], [True]

    def second(spark, docs, tables):
        calls.append("second")
        if broken:
            raise RuntimeError("stopped")
        return docs.where("doc_id > 1")

    stages = [("first", lambda spark, docs, tables: calls.append("first") or docs.where("doc_id > 0")), ("second", second)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, scratch, work=scratch + "/work")
    broken.clear()
    for _ in range(2):
        assert corpus_pipeline.run(spark, scratch, work=scratch + "/work").count() == 3
    assert calls == ["first", "second", "second"]
