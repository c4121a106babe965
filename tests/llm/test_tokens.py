"""Piece encoding against the model's own library, and token totals against a recount."""

import os
import random

import pytest
import sentencepiece
from pyspark.errors import PySparkException

from songbook.llm import pieces
from songbook.llm.token_rollups import TokenRollup, count_tokens

TEXTS = ["", " ", "  ", "Hello  world\t\n x", "ﬁ １２ é é 　z ", "▁odd▁", "<s> <0x41> <unk>", "aaaaaaa" * 30,
         "漢字かな交じり文🙂‍↔️", "x" * 20000, "don't 12345 ...---...", "\x00 \x07", " lead", "trail "]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_ids_equal_the_librarys(path):
    library, transducer = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load(path)
    rnd = random.Random(3)
    syllables = ["the", "ing", "er", "über", "ción", " ", "  ", "a", "e", "t", "\n", "9", "ß", "漢", "Th", "."]
    texts = TEXTS + ["".join(rnd.choices(syllables, k=60)) for _ in range(1500)]
    for text in texts:
        assert transducer.encode(text) == library.encode(text), text


def test_round_trip(spark, path):
    texts = [t for t in TEXTS if "▁" not in t]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None])], "doc_id bigint, text string, ids string")
    rows = {r.doc_id: r for r in pieces.decode(pieces.encode(docs)).collect()}
    assert [rows[i].decoded for i in range(len(texts))] == texts
    assert rows[0].ids == [] and rows[len(texts)].ids is None and rows[len(texts)].decoded is None
    assert pieces.encode(docs.limit(0)).count() == 0


def test_totals_follow_the_changes(spark, tmp_path):
    rnd, stored, rollup = random.Random(9), {}, TokenRollup(spark, str(tmp_path / "totals"))
    assert rollup.totals().count() == 0
    schema = "change string, source string, lang string, tokenizer string, n_tokens bigint, n_docs int"
    for batch in range(4):
        changes = []
        for doc in rnd.sample(range(60), 40):
            old, new = stored.get(doc), (rnd.choice(["web", "books", None]), rnd.choice(["en", "de"]), "v1", rnd.choice([0, 5, 10 ** 12]))
            if old is None:
                changes.append(("insert", *new, 1))
                stored[doc] = new
            elif rnd.random() < 0.5:
                changes.append(("delete", *stored.pop(doc), 1))
            else:
                changes += [("update_preimage", *old, 1), ("update_postimage", *new, 1)]
                stored[doc] = new
        frame = spark.createDataFrame(changes, schema)
        assert rollup.commit(f"day/{batch}", frame) and not rollup.commit(f"day/{batch}", frame)
        expected = {}
        for *key, n in stored.values():
            docs, tokens = expected.get(tuple(key), (0, 0))
            expected[tuple(key)] = docs + 1, tokens + n
        assert {(r.source, r.lang, r.tokenizer): (r.n_docs, r.n_tokens) for r in rollup.totals().collect()} == expected


def test_a_stopped_commit_does_not_count(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    frame = spark.createDataFrame([("insert", "web", "en", "v1", 7)], "change string, source string, lang string, tokenizer string, n_tokens bigint")
    with pytest.raises(PySparkException):
        rollup.commit("a", frame.replace("insert", "upsert"))
    assert rollup.totals().count() == 0
    assert rollup.commit("a", frame)
    assert [tuple(r) for r in rollup.totals().collect()] == [("web", "en", "v1", 1, 7)]


def test_token_counts(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, ""), (3, None)], "doc_id bigint, text string")
    assert [r.n_tokens for r in count_tokens(docs, os.environ["TOKENIZER_DIR"]).orderBy("doc_id").collect()] == [2, 0, 0]
