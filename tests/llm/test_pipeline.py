"""The pipeline's stages on made-up documents with nulls, repeated ids and columns named like the operators' own."""

import random

import pytest

import corpus_pipeline as pipeline

PASSAGE = " ".join(f"shared{i}" for i in range(30))
ROWS = [(1, "first text " + PASSAGE, 5, 0.5), (2, PASSAGE + " and something else at the end of it", 6, 0.5), (3, "a b c d e f g", 7, 0.5),
        (3, "a b c d e f g", 7, 0.5), (None, "no id but words of its own", 8, None), (None, None, None, None), (9, "", 0, 0.1)]


@pytest.mark.parametrize("names", ["doc_id long, text string, row_key long, score double",
                                   "doc_id long, text string, n_chars long, n_removed double"])
def test_stages_keep_all_columns(spark, names):
    docs = spark.createDataFrame(ROWS, names)
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted((r[0] for r in rows if r[0] is not None)) == [1, 2, 3, 9] and len(rows) == 5
    cut = {r.doc_id: r for r in pipeline.cut_repeated_passages(spark, docs.where("doc_id in (1, 2)"), "").collect()}
    assert tuple(cut[1]) == ROWS[0]
    rest = "and something else at the end of it"
    assert tuple(cut[2]) == (2, rest, len(rest) if "n_chars" in names else 6, 0.5)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pipeline.keep_one_of_near_duplicates(spark, docs, "").count() == 0
    assert pipeline.cut_repeated_passages(spark, docs, "").count() == 0


def test_each_group_keeps_one_document_with_or_without_ids(spark):
    rnd = random.Random(1)
    a, b, c, d, e = (" ".join(f"w{rnd.randrange(10 ** 6)}" for _ in range(60)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (None, e), (9, e), (8, e)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (8, e)], key=str)
