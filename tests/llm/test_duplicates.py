"""SimHash components and substring removal against brute-force versions."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest
import xxhash

from songbook.llm.components import connected_components
from songbook.llm.simhash import fingerprint, near_duplicates
from songbook.llm.substring_dedup import COVERS, _Block, _WordHashes, remove_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _simhash(text, width=3):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def _components(prints, max_bits):
    """doc_id -> smallest doc_id reached, comparing all pairs."""
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def _texts(seed):
    """Random texts with copies that differ in a few words, and odd rows."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abcdeÄé", k=rnd.randint(1, 5))) for _ in range(300)]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.choice([1, 2, 3, 40, 150]))) for _ in range(60)]
    for base in rnd.choices(texts[:20], k=60):
        words = base.split(" ")
        words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
        texts.append(rnd.choice([" ", "\n", "\t "]).join(words).upper() if rnd.random() < 0.2 else " ".join(words))
    return [*texts, None, "", " \n ", texts[3], texts[3], "one", "ONE", "Ä b", "x y z \x1f w"]


def test_fingerprint_matches_its_definition():
    for text in _texts(1):
        assert fingerprint(text.encode() if text else None, 3) == _simhash(text)


@pytest.mark.parametrize("max_bits", [0, 3, 8])
def test_components_match_all_pairs(spark, max_bits):
    texts = _texts(2)
    docs = spark.createDataFrame([(i * 7 + 1, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, print string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, 3, max_bits).collect()}
    assert got == _components({i * 7 + 1: _simhash(t) for i, t in enumerate(texts)}, max_bits)


def test_dense_cells_are_compared_in_blocks(spark, monkeypatch):
    """Many fingerprints a few bits from one centre meet in one cell, larger than a block."""
    from songbook.llm import simhash

    monkeypatch.setattr(simhash, "CELL_BLOCK", 8)
    rnd = random.Random(5)
    prints = {(1 << 40) + 12345}
    while len(prints) < 150:
        prints.add(rnd.choice(sorted(prints)) ^ (1 << rnd.randrange(30)) ^ (1 << rnd.randrange(30)))
    prints |= {rnd.getrandbits(63) for _ in range(50)}
    rows = spark.createDataFrame([(p,) for p in sorted(prints)], "print bigint")
    found = {r.node: r.root for r in connected_components(simhash.links(rows, 3)).collect()}
    expected = _components({p: p for p in prints}, 3)
    assert {p: found.get(p, p) for p in prints} == expected


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500), (900, 800)], "a bigint, b bigint")
    found = {r.node: r.root for r in connected_components(chain).collect()}
    assert found == {i: 0 for i in range(201)} | {800: 800, 900: 800}
    assert connected_components(chain.limit(0)).count() == 0


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates(docs).count() == 0
    assert remove_repeated_windows(docs).count() == 0


def _removed(docs, window):
    first = {}
    words = [(i, WORD.findall(t or "")) for i, t in docs]
    for i, w in words:
        for p in range(len(w) - window + 1):
            if i is not None:
                key = tuple(w[p:p + window])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for p in range(len(w) - window + 1):
            if i is not None and first[tuple(w[p:p + window])] < i:
                gone |= set(range(p, p + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [2, 13, 14])
def test_removal_matches_all_windows(spark, monkeypatch, window):
    from songbook.llm import substring_dedup

    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 2000)
    rnd = random.Random(window)
    words = [f"w{i}" for i in range(400)] + ["Ä", " ", "|"]
    passages = [rnd.choices(words, k=rnd.choice([12, 13, 14, 30, 60])) for _ in range(12)]
    docs = []
    for i in range(120):
        text = []
        for _ in range(rnd.randint(0, 4)):
            text += rnd.choices(words, k=rnd.randint(0, 20)) + rnd.choice(passages)
        docs.append((i * 3, rnd.choice([" ", "\n"]).join(text)))
    docs += [(1, docs[5][1]), (-4, docs[9][1]), (500, None), (501, ""), (None, docs[5][1]), (15, docs[5][1]),
             (502, "again " * 40), (503, "again " * 14)]
    rnd.shuffle(docs)
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, n_words int").repartition(5)
    got = remove_repeated_windows(frame, window)
    assert got.columns == ["doc_id", "text", "n_words", "n_removed", "kept_text"]
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got.collect()], key=str) == _removed(docs, window)


def test_covers_hold_every_difference():
    for period, residues in COVERS.items():
        assert {(a - b) % period for a in residues for b in residues} == set(range(period))


def test_a_block_of_documents_takes_little_memory_beside_its_text():
    rows = pa.record_batch({"doc_id": [1, 2], "text": ["one two three four " * 50_000, "five six " * 50_000]})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as out:
        out.write_batch(rows)
    data = sink.getvalue().to_pybytes()
    tracemalloc.start()
    try:
        block = _Block(data, _WordHashes())
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert block.counts.tolist() == [200_000, 100_000]
    assert held < 24 * len(block.hashes)
