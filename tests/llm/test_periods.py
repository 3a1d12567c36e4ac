"""Runs of repeated words against brute force (all texts are made up)."""

import hashlib
import random
import time

import numpy as np
import pytest

from starloom.llm import periods


def brute_lyndon(codes):
    longest = []
    for i in range(len(codes)):
        longest.append(max(n for n in range(1, len(codes) - i + 1) if all(codes[i:i + n] < codes[i + k:i + n] for k in range(1, n))))
    return longest


def brute_runs(words, least_words=24, least_repeats=3):
    """Every stretch that no neighbour extends, with its smallest period."""
    found = {}
    for p in range(1, len(words) // least_repeats + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(least_words, least_repeats * p):
                    found.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng):
    """Words with repeated stretches, some inside each other."""
    words = []
    while len(words) < rng.randint(0, 160):
        part = rng.choices("abc", k=rng.randint(1, 9)) * rng.choice([1, 1, 3, 4, 9])
        words += part * rng.choice([1, 1, 3]) + rng.choices("abcdefg", k=rng.randint(0, 12))
    return words


def test_lyndon_lengths_match_their_definition():
    rng = random.Random(1)
    for _ in range(400):
        codes = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 30))]
        assert periods.lyndon_lengths(codes) == brute_lyndon(codes)
    assert periods.lyndon_lengths([]) == []


def test_runs_match_brute_force():
    rng, several = random.Random(2), 0
    for _ in range(600):
        words = [w.encode() for w in repetitive(rng)]
        found = periods.word_runs(words, 24, 3)
        assert found == brute_runs(words)
        several += len(found) > 1
    assert several > 50
    for words, least, repeats in ((["a"] * 5, 5, 5), (list("abababab"), 6, 4), (list("xabcabcabcabcy"), 12, 4)):
        assert periods.word_runs([w.encode() for w in words], least, repeats) == brute_runs([w.encode() for w in words], least, repeats)


def test_long_texts_take_little_more_than_their_length():
    """One word 200,000 times, and words that rise throughout, would take hours if places were compared in pairs."""
    began = time.monotonic()
    assert periods.word_runs([b"a"] * 200_000, 24, 3) == [(0, 200_000, 1)]
    assert periods.find_runs(np.arange(100_000), 24, 3) == set()
    assert time.monotonic() - began < 30


def test_every_row_is_folded(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one two", "la " * 40, "x  y\tz " * 9 + "end", *[" ".join(repetitive(rng)) for _ in range(60)]]
    rows = [(None if i == 3 else min(i, 50), t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, folded string, runs int")
    found = sorted((tuple(r) for r in periods.digest(periods.periodic_runs(docs)).collect()), key=str)
    expected = []
    for doc, text, _, _ in rows:
        words = (text or "").split()
        runs = brute_runs(words)
        gone = {i for a, n, p in runs for i in range(a + p, a + n)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{a},{n},{p}\n" for a, n, p in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                         *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept))))
    assert found == sorted(expected, key=str)
    assert periods.periodic_runs(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        periods.periodic_runs(docs, least_repeats=2)
