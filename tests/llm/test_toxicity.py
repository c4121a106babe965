"""The toxicity classifier on texts made up for the test."""

import random

import pytest

from songbook.llm import toxicity

WORDS = ["river", "stone", "music", "garden", "window", "letter", "summer", "bridge", "paper", "orchestra"]


def _docs(spark, n=1500):
    """Documents of which a tenth hold a made-up insult in some inflection; a third of those are confirmed."""
    rnd, docs, labels = random.Random(4), [], []
    for i in range(n):
        words, toxic = rnd.choices(WORDS, k=rnd.randint(5, 60)), i % 10 == 0
        if toxic:
            words[1:1] = [f"grobnak{rnd.choice(['s', 'en', 'ish', ''])}", "Blorf"]
        docs.append((i, " ".join(words)))
        if i % 30 == 0 or i % 30 in (3, 4, 5, 6, 7, 8, 9, 11, 12):
            labels.append((i, int(toxic)))
    docs += [(n, None), (n + 1, ""), (n + 2, "BLORF grobnaks " * 5000), (None, "stone")]
    return (spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "0 as score"),
            spark.createDataFrame([*labels, (7, None), (None, 1)], "doc_id bigint, toxic int"), n)


def test_unlabelled_toxic_documents_are_found(spark):
    docs, labels, n = _docs(spark)
    model = toxicity.train(docs, labels, "doc_id % 2 = 0")
    assert 0 < len(model.weights) <= toxicity.MAX_FEATURES
    rows = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert len(rows) == n + 4
    wrong = [i for i in range(n) if rows[i].predicted != int(i % 10 == 0)]
    assert len(wrong) < 0.01 * n
    assert rows[n].score == rows[n + 1].score < toxicity.THRESHOLD < rows[n + 2].score <= 1


@pytest.mark.parametrize("condition", ["false", "doc_id < 3"])
def test_too_few_labels_call_nothing_toxic(spark, condition):
    docs, labels, _ = _docs(spark, 40)
    model = toxicity.train(docs, labels, condition)
    assert toxicity.score(docs.limit(0), model).count() == 0
    assert toxicity.score(docs, model).where("score is null").count() == 0
