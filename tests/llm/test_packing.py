"""Packing covers every token once, in full sequences, with the vocabulary's own ids."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from songbook.llm import packing
from songbook.llm.packing import load_encoding, pack, pack_documents

TEXTS = ["", " ", "\n\n  x\t\t", "It's we'll THEY'RE 12345 ²½ ａｂ", "a<|endoftext|> b", "née Über ñandú  。日本語 🙂‍↔️", "x" * 9000,
         "tail   ", "a  b \r\n c", None]


def _tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_tokenizer_file():
    encoding, tokenizer = load_encoding(os.environ["TOKENIZER_DIR"]), _tokenizer()
    rnd = random.Random(1)
    texts = [t or "" for t in TEXTS] + ["".join(rnd.choices("ab 'sl1²é\n\t.!漢 ", k=40)) for _ in range(500)]
    for text in texts:
        assert encoding.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_piece_lies_in_one_place(spark):
    rnd = random.Random(3)
    texts = TEXTS + [" ".join(rnd.choices(["alpha", "beta", "gamma", "delta", "né"], k=rnd.randint(1, 900))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, offset string").repartition(2)
    rows = pack_documents(docs).collect()
    tokenizer, by_doc, by_sequence = _tokenizer(), {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= 2048 and at.bit_count() == 1


def test_seed_is_packed_with_its_likeness():
    """Two subjects that share no token: sequences do not mix them while both are at hand."""
    rnd = np.random.default_rng(0)
    documents = [rnd.integers(100 + 1000 * (i % 2), 1000 + 1000 * (i % 2), 300).astype(np.uint32) for i in range(40)]
    mixed = [s for s in pack(documents, length=1024) if len({d % 2 for d, _, _ in s}) > 1]
    assert len(mixed) <= 2


def test_all_tokens_of_a_seed_count():
    """The seed shares 200 tokens with five documents and 12 rarer ones with a document on something else."""
    shared, rare = np.arange(200), np.arange(200, 212)
    documents = [np.concatenate((shared, rare)), np.concatenate((rare, np.arange(1000, 1200)))]
    documents += [np.concatenate((shared, np.arange(12) + 2000 + 100 * i)) for i in range(5)]
    first = next(iter(pack([d.astype(np.uint32) for d in documents], length=424)))
    assert first[0][0] == 0 and first[1][0] >= 2


def test_short_texts_fill_a_sequence_with_their_likeness():
    """Each subject has 100 texts of 8 tokens, and a sequence holds 64 of them."""
    rnd = np.random.default_rng(1)
    documents = [(rnd.integers(0, 20, 8) + 100 * (i % 4)).astype(np.uint32) for i in range(400)]
    first = next(iter(pack(documents, length=512)))
    assert len(first) == 64 and {d % 4 for d, _, _ in first} == {0}


def test_neighbours_are_the_best_by_plain_bm25():
    rnd = np.random.default_rng(4)
    rests = [(rnd.zipf(1.3, rnd.integers(5, 200)) % 500).astype(np.uint32) for _ in range(120)]
    corpus = packing._Corpus(np.bincount(np.concatenate([np.unique(r) for r in rests]), minlength=500), 120, np.mean([len(r) for r in rests]))
    index = packing._Index(corpus, rests)
    for seed in range(0, 120, 7):
        for i, rest in enumerate(rests):
            want = 0.0
            for t in set(rests[seed].tolist()) & set(rest.tolist()):
                n, tf = corpus.spread[t], (rest == t).sum()
                idf = math.log(1 + (120 - n + 0.5) / (n + 0.5))
                want += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(rest) / corpus.mean))
            assert abs(index.scores(seed)[i] - want) < 1e-9
        scores = index.scores(seed)
        best = sorted((i for i in range(120) if i != seed), key=lambda i: (-scores[i], i))
        assert index.neighbours(seed, np.ones(120, int), 40)[:32] == best[:32]


def test_neighbours_from_all_partitions_meet_in_small_shards(spark, monkeypatch):
    """Each of 20 subjects has four texts, dealt over the partitions; a shard holds a few subjects."""
    monkeypatch.setattr(packing, "SHARD_TOKENS", 3000)
    rnd = random.Random(2)
    words = [f" {a}{b}" for a in "bcdfghjklm" for b in ("all", "end", "ill", "ore", "ump", "ist")]
    subjects = [rnd.sample(words, 12) for _ in range(20)]
    texts = [(i, "".join(rnd.choices(subjects[i % 20], k=100))) for i in range(80)] + [(None, "no id"), (7, "repeated id"), (7, "repeated id")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(4)
    sequences, tokens = {}, {}
    for r in pack_documents(docs, length=512).collect():
        sequences.setdefault(r.sequence_id, []).append(r)
        tokens[r.doc_id] = tokens.get(r.doc_id, 0) + r.length
    full = [rows for rows in sequences.values() if sum(r.length for r in rows) == 512]
    alike = sum(max(Counter((r.doc_id or 0) % 20 for r in rows).values()) >= len(rows) / 2 for rows in full)
    assert alike >= 0.7 * len(full) and len(full) >= 15
    assert set(tokens) == {None, *range(80)}


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
