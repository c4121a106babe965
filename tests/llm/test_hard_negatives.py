"""Hard negatives against a search of all rows."""

import numpy as np
import pytest

from songbook.llm import hard_negatives as hn


def brute(rows, step):
    """rows: id -> (label, integer vector)."""
    found = set()
    for a in sorted(i for i in rows if i % step == 0):
        label, v = rows[a]
        ranked = sorted(((int(np.dot(v, w)), i, other) for i, (other, w) in rows.items() if i != a), key=lambda r: (-r[0], r[1]))
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * p <= 100 * r[0] <= 95 * p][:3]
            found |= {(a, positive, place, i, p, s) for place, (s, i, _) in enumerate(fits, 1)}
    return found


def run(spark, data, condition):
    table = spark.createDataFrame(data, "vec_id long, label int, embedding array<float>, score string")
    return sorted(map(tuple, hn.hard_negatives(table, condition).collect()))


@pytest.mark.parametrize("shard_rows", [64, 8192])
def test_equals_a_search_of_all_rows(spark, monkeypatch, shard_rows):
    """One label holds a third of the rows; small integers make many ties."""
    monkeypatch.setattr(hn, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hn, "FIRST_STEP", 2)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (400, 6)) / 256
    vectors[::9] = vectors[0]
    vectors[50] = 0
    labels = np.where(rng.random(400) < 0.33, 0, rng.integers(1, 6, 400))
    data = [(i, int(labels[i]), vectors[i].tolist(), "x") for i in range(400)]
    want = brute({i: (int(labels[i]), np.floor(vectors[i] * 256).astype(int)) for i in range(400)}, 10)
    assert run(spark, data, "vec_id % 10 = 0") == sorted(want) and want


def test_odd_rows(spark):
    """Nulls take no part, a repeated id counts once, and labels without a second row have no positives."""
    good = [1.0, 1.0]
    data = [(0, 1, good, "a"), (0, 1, good, "a"), (1, 1, good, "a"), (2, 2, [0.5, 0.5], "a"), (2, 3, [9.0, 9.0], "a"),
            (3, 2, [0.5, 0.4], None), (4, None, good, "a"), (None, 1, good, "a"), (5, 2, None, "a"), (6, 2, [None, 1.0], "a"),
            (7, 2, [float("nan"), 1.0], "a"), (8, 2, [float("inf"), 1.0], "a"), (10, 9, good, "a")]
    got = run(spark, data, "vec_id % 10 = 0")
    assert got == [(0, 1, 1, 2, 131072, 65536)]
    assert run(spark, [], "vec_id % 10 = 0") == []


def test_exact_beyond_the_precision_of_doubles(spark):
    big = float(1 << 20)
    data = [(0, 1, [big, 1.0], ""), (1, 1, [big, 3.0], ""), (2, 2, [big / 2, 2.0], ""), (3, 2, [big / 2, 1.0], "")]
    want = brute({i: (l, np.array([int(x * 256) for x in v], dtype=object)) for i, l, v, _ in data}, 10)
    assert run(spark, data, "vec_id % 10 = 0") == sorted(want) and want
