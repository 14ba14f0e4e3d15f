"""Runs against a check of every period at every place."""

import re

import numpy as np

from marquee.llm.periodic_runs import WaveletTree, collapse_runs, find_runs, run_digests

SCHEMA = "doc_id long, text string, runs string, n_words string"


def brute_force(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    """Every run as (start, length, smallest period)."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(shortest, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def periodic_sequences():
    """Made-up sequences: random, over few symbols, Fibonacci and Thue-Morse words, nested and neighbouring repeats."""
    rng = np.random.default_rng(3)
    for i in range(300):
        pieces = []
        for _ in range(rng.integers(1, 6)):
            part = rng.integers(0, rng.integers(1, 9), rng.integers(1, 25))
            pieces.append(np.tile(part, rng.integers(1, 7))[rng.integers(0, 4) :])
        sequence = np.concatenate(pieces)
        yield np.tile(sequence, 1 + i % 3)[: 500]
    fibonacci, before = [0, 1], [0]
    while len(fibonacci) < 300:
        fibonacci, before = fibonacci + before, fibonacci
    yield np.array(fibonacci)
    yield np.array([i.bit_count() % 2 for i in range(512)])
    yield np.zeros(700, int)
    yield np.tile([0] * 40 + [1], 12)
    yield np.zeros(0, int)
    yield np.arange(40)


def test_every_run_is_found():
    for sequence in periodic_sequences():
        start, end, period = find_runs(sequence.astype(np.int64))
        assert list(zip(start.tolist(), (end - start).tolist(), period.tolist(), strict=True)) == brute_force(sequence.tolist())


def test_smallest_value_from_a_bound_on():
    rng = np.random.default_rng(1)
    values = rng.permutation(200)
    tree = WaveletTree(values)
    low, high, bound = rng.integers(0, 200, 500), rng.integers(0, 201, 500), rng.integers(0, 300, 500)
    low, high = np.minimum(low, high), np.maximum(low, high)
    want = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(low, high, bound, strict=True)]
    assert tree.successor(low, high, bound, none=-1).tolist() == want


def test_texts_lose_their_repeats(spark):
    texts = ["a b c " * 9 + "d", "x\n" * 30, "no repeats here", "", None, " \t", "é ü " * 6 + "a b c " * 9, " ".join(f"w{i}" for i in range(700)) + " z" * 200_000, "a b c " * 9 + "d"]
    docs = spark.createDataFrame([(i if i % 4 else None, text, "other", "other") for i, text in enumerate(texts)], SCHEMA)
    want = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force(words) if len(words) < 1000 else [(700, 200_000, 1)]
        gone = {j for start, length, period in runs for j in range(start + period, start + length)}
        want.append((i if i % 4 else None, len(words), runs, " ".join(w for j, w in enumerate(words) if j not in gone)))
    assert sorted([(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.text) for r in collapse_runs(docs).collect()], key=str) == sorted(want, key=str)


def test_longest_run_and_empty_table(spark):
    row = run_digests(spark.createDataFrame([(1, "a b " * 7 + "c " * 14 + "d", None, None)], SCHEMA)).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 14, 2, 7000)
    none = run_digests(spark.createDataFrame([(1, None, None, None)], SCHEMA)).first()
    assert none.n_runs == 0 and none.start is none.length is none.period is none.exponent_milli is None and none.runs_sha256 == none.collapsed_sha256
    assert run_digests(spark.createDataFrame([], SCHEMA)).count() == 0
