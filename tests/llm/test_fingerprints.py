"""Threshold-scaled fingerprints against a word-by-word model."""

import re
import struct

import xxhash
from pyspark.sql import functions as F

from songbook.llm import fingerprints as fp


def expected(text, one_in=fp.KEPT_ONE_IN):
    """The kept hashes of a text; with ``one_in`` 1 all of them."""
    words = [xxhash.xxh64_intdigest(w, 42) for w in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())]
    hashes = set()
    for i in range(max(1, len(words) - 4) if words else 0):
        h = 42
        for w in words[i:i + 5]:
            h = xxhash.xxh64_intdigest(struct.pack("<Q", w), h)
        hashes.add(h - (1 << 64) if h >> 63 else h)
    low = sorted(h for h in hashes if one_in == 1 or h < (1 << 64) // one_in - (1 << 63))
    return low or sorted(hashes)[:1]


LONG = " ".join(f"word{i * i % 9973}" for i in range(30_000))
TEXTS = [None, "", " \t\n", "one", "one two three four five", "Ünïcode\x0bwörds  and more \x1c here now", LONG,
         LONG, LONG[:9000], "other " * 400, "\r\nodd  spacing\there and there and everywhere else "]


def test_equal_to_the_model_with_nulls_empty_long_and_repeated_texts(spark):
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id int, text string, sketch string")
    got = {r.doc_id: r.found for r in rows.select("doc_id", fp.fingerprint("text").alias("found")).collect()}
    assert got == {i: expected(t) for i, t in enumerate(TEXTS)}
    assert got[6] == got[7] and not got[0] and not got[2] and len(got[3]) == 1
    assert rows.limit(0).select(fp.fingerprint("text")).count() == 0


def test_a_merged_fingerprint_is_that_of_all_shingles(spark):
    parts = spark.createDataFrame([(a, b) for a in TEXTS for b in TEXTS], "a string, b string")
    got = parts.select("a", "b", fp.merged(fp.fingerprint("a"), fp.fingerprint("b")).alias("both")).collect()
    for r in got:
        every = sorted(set(expected(r.a, 1)) | set(expected(r.b, 1)))
        low = [h for h in every if h < (1 << 61) - (1 << 63)]
        assert r.both == (low or every[:1])


def test_containment_between_unequal_texts(spark):
    """A tenth of a long text lies wholly in it; the reverse share is a tenth, within sampling error."""
    part = " ".join(LONG.split()[3000:6000])
    row = (spark.createDataFrame([(LONG, part, None)], "a string, b string, c string")
           .select(*[fp.fingerprint(c).alias(c) for c in "abc"])
           .select(fp.containment("b", "a"), fp.containment("a", "b"), fp.resemblance("a", "b"), fp.resemblance("a", "a"),
                   fp.containment("c", "c"), fp.containment("a", "c"), fp.containment("c", "a"), fp.resemblance("c", "c")).first())
    share = len(expected(part, 1)) / len(expected(LONG, 1))
    assert row[0] == 1 and abs(row[1] - share) < 0.05 and abs(row[1] - row[2]) < 1e-9 and row[3] == 1
    assert list(row[4:]) == [1, 0, 0, 1]


def test_hexadecimal_digits(spark):
    got = spark.range(1).select(fp.hexadecimal(F.array(F.lit(-(1 << 63)), F.lit(10)))).first()[0]
    assert got == "8" + "0" * 15 + "0" * 15 + "a"
