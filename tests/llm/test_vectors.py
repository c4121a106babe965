"""Vector searches against brute force."""

import math
import os

import numpy as np
import pytest

from songbook.llm import neighbours, topk

SCHEMA = "vec_id bigint, embedding array<float>, label int, score double"


def _vectors(n, dims, seed):
    """Random vectors with many copies of one, ties, and rows that take no part."""
    rnd = np.random.default_rng(seed)
    rows = [(i, rnd.normal(size=dims).astype(np.float32).tolist(), 0, 0.0) for i in range(n)]
    common = rows[-1][1]
    rows = [(i, common if i % 3 == 1 else v, 0, 0.0) for i, v, _, _ in rows]
    odd = [None, [None] * dims, [math.nan] * dims, [math.inf] + [0.0] * (dims - 1)]
    return rows, rows + [(n + i, v, None, None) for i, v in enumerate(odd)] + [(None, common, 1, 1.0)]


def _expected_integers(rows, every, k):
    v = np.floor(256 * np.array([r[1] for r in rows], np.float64)).astype(np.int64)
    out = []
    for q in range(0, len(rows), every):
        ranked = sorted((-int(s), i) for i, s in enumerate(v @ v[q]) if i != q)[:k]
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(ranked)]
    return out


@pytest.mark.parametrize("n,k", [(700, 5), (4, 5), (1, 5)])
def test_exact_top_k(spark, monkeypatch, n, k):
    monkeypatch.setattr(topk, "SHARD_ROWS", 150)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 40)
    rows, given = _vectors(n, 7, n)
    got = topk.exact_top_k(spark.createDataFrame(given, SCHEMA), "vec_id % 5 = 0", k).collect()
    assert sorted(map(tuple, got)) == _expected_integers(rows, 5, k)


def test_exact_top_k_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 100)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 50)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        rows, given = _vectors(500, 5, 3)
        got = topk.exact_top_k(spark.createDataFrame(given, SCHEMA), "vec_id % 5 = 0", 5).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert sorted(map(tuple, got)) == _expected_integers(rows, 5, 5)


def test_large_components_stay_exact(spark):
    rows = [(0, [2.0 ** 20, 1.0]), (1, [2.0 ** 20, 1.0]), (2, [2.0 ** 20, 2.0]), (3, [2.0 ** 20 + 0.125])]
    got = topk.exact_top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "vec_id = 0", 3)
    big = 2 ** 28
    assert [(r.vec_id, r.score) for r in got.orderBy("rank").collect()] == [
        (3, big * (big + 32)), (2, big * big + 256 * 512), (1, big * big + 256 * 256)]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert topk.exact_top_k(empty, "vec_id % 5 = 0").count() == 0
    assert neighbours.nearest_neighbours(empty, "vec_id % 5 = 0").count() == 0


def test_few_vectors_are_found_exactly(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 50)
    monkeypatch.setattr(neighbours, "PART_QUERIES", 20)
    rows, given = _vectors(300, 6, 1)
    given.append((900, [0.0] * 6, 0, 0.0))
    got = neighbours.nearest_neighbours(spark.createDataFrame(given, SCHEMA), "vec_id % 4 = 0", 5).collect()
    v = np.array([r[1] for r in rows], np.float64)
    length = np.sqrt((v * v).sum(1))
    expected = {}
    for q in range(0, 300, 4):
        cosine = (v * v[q]).sum(1) / (length * length[q])
        expected[q] = [i for _, i in sorted((-round(s, 12), i) for i, s in enumerate(cosine) if i != q)[:5]]
        for r in got:
            if r.query_id == q:
                assert r.score == pytest.approx(cosine[r.vec_id], abs=1e-12)
    found = {q: [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in expected}
    assert found == expected


def test_very_small_and_large_vectors(spark):
    rows = [(0, [1e-170, 2e-170]), (1, [1e-175, 2e-175]), (2, [2e200, 1e200]), (3, [0.0, 0.0]), (4, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_neighbours(table, "vec_id = 0", 5).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 4]
    assert [r.score for r in got] == pytest.approx([1.0, 0.8, -1 / math.sqrt(5)], abs=1e-12)


@pytest.mark.parametrize("probes", [128, 1])
def test_small_groups_get_all_their_neighbours(spark, monkeypatch, probes):
    """Groups of three copies, each near a centroid of its own, hold two neighbours of the five asked for."""
    monkeypatch.setattr(neighbours, "LIST_ROWS", 3)
    monkeypatch.setattr(neighbours, "PROBES", probes)
    monkeypatch.setattr(neighbours, "BEAM", probes)
    groups = np.random.default_rng(4).normal(size=(60, 16)).tolist()
    table = spark.createDataFrame([(i, groups[i // 3], 0, 0.0) for i in range(180)], SCHEMA)
    got = neighbours.nearest_neighbours(table, "vec_id % 4 = 0", 5).toPandas()
    for q in range(0, 180, 4):
        found = got[got.query_id == q].sort_values("rank").vec_id.tolist()
        assert len(found) == 5
        assert found[:2] == [i for i in range(q // 3 * 3, q // 3 * 3 + 3) if i != q]


def test_recall_on_the_embeddings_table(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    got = neighbours.nearest_neighbours(table, "vec_id % 50 = 0", 5).toPandas()
    rows = table.orderBy("vec_id").toPandas()
    v = np.stack(rows.embedding).astype(np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    hits = 0
    for q in range(0, len(v), 50):
        like = v @ v[q]
        like[q] = -2
        hits += len(set(np.argsort(-like)[:5]) & set(got.vec_id[got.query_id == q]))
    assert hits >= 0.9 * 5 * len(range(0, len(v), 50))
