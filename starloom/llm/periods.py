"""Stretches of text that repeat with a fixed period, and texts with the repeats folded away.

A run is a stretch of words equal to itself shifted by its period, as long as
it can be.  Under one of two opposite word orders, the least rotation of its
repeated part is the longest Lyndon word at the place where it starts (a
Lyndon word is smaller than all its own suffixes).  So the lengths of these
words under both orders name every candidate, and the longest common extension
of text and shifted text, to both sides, turns each into its run.

The lengths come from the first phase of Baier's suffix sorter: groups of
suffixes with a common start are visited from the largest to the smallest, and
each lengthens the starts of the suffixes just before its members.  Only
stretches whose short word sequences all occur twice go through this, as no
other can lie in a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE = np.uint64(0x9E3779B97F4A7C15)
# Texts whose results leave a task at once.
ROWS = 500
RUN_LIST = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word starting at each place of ``codes``, whose end counts as smaller than any code.

    Groups form a list from the smallest to the largest start.  When one is
    visited, all larger suffixes have been.  The nearest unvisited place
    before a member holds a smaller suffix, whose start then takes in the
    group's start, once for each member that leads to it.
    """
    members: list[list[int]] = [[] for _ in range(max(codes, default=-1) + 1)]
    for place, code in enumerate(codes):
        members[code].append(place)
    group, length = list(codes), [1] * len(codes)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    unvisited = [*range(len(codes)), -1]  # the way to the nearest unvisited place on the left, -1 at the end
    visited = len(members) - 1
    while visited >= 0:
        places = [p for p in members[visited] if group[p] == visited]
        for place in places:
            unvisited[place] = place - 1
        times: dict[int, int] = {}
        for place in places:
            while unvisited[place] != place:
                unvisited[place] = place = unvisited[unvisited[place]]
            times[place] = times.get(place, 0) + 1
        times.pop(-1, None)
        moved: dict[tuple[int, int], list[int]] = {}
        for place, n in times.items():
            length[place] += n * length[places[0]]
            moved.setdefault((n, group[place]), []).append(place)
        # The more repeats of the visited start, the larger the suffix: each group goes right above its old one.
        for n, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new = len(members)
            members.append(moved[n, old])
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = new
            for place in members[new]:
                group[place] = new
        visited = below[visited]
    return length


def find_runs(codes: np.ndarray, least_words: int, least_repeats: int) -> set[tuple[int, int, int]]:
    """Runs (start, length, period) of a sequence of codes from 0 up."""
    found: set[tuple[int, int, int]] = set()
    for order in (codes, codes.max() - codes):
        period = np.array(lyndon_lengths(order.tolist()))
        start = np.flatnonzero(np.arange(len(codes)) + 2 * period <= len(codes))
        for at in (lambda p: 0, lambda p: p // 2, lambda p: p - 1):  # a quick look before the full comparison
            near = start + at(period[start])
            start = start[codes[near] == codes[near + period[start]]]
        for p in np.unique(period[start]).tolist():
            differ = np.concatenate([[-1], np.flatnonzero(codes[:-p] != codes[p:]), [len(codes) - p]])
            after = np.unique(np.searchsorted(differ, start[period[start] == p]))
            begins, ends = differ[after - 1] + 1, differ[after] + p
            long = ends - begins >= max(least_words, least_repeats * p)
            found.update((a, b - a, p) for a, b in zip(begins[long].tolist(), ends[long].tolist()))
    return found


def word_runs(words: list[bytes], least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """Runs of a text's words by start, then period: first word, length and period in words."""
    size = least_words // least_repeats
    if len(words) < least_words:
        return []
    # In a run, the ``size`` words from any place come again one period before or after it.
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams = hashes[:len(words) - size + 1].copy()
    for i in range(1, size):
        grams = grams * BASE + hashes[i:len(words) - size + 1 + i]
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    twice = np.zeros(len(grams) + 2, bool)
    twice[order[1:][same] + 1] = twice[order[:-1][same] + 1] = True
    edges = np.flatnonzero(twice[1:] != twice[:-1])
    found: set[tuple[int, int, int]] = set()
    for a, b in zip(edges[::2].tolist(), (edges[1::2] + size - 1).tolist()):
        if b - a >= least_words:
            known: dict[bytes, int] = {}
            codes = np.array([known.setdefault(w, len(known)) for w in words[a:b]])
            found.update((a + start, length, p) for start, length, p in find_runs(codes, least_words, least_repeats))
    return sorted(found, key=lambda r: (r[0], r[2]))


def fold(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that a run holds after its first period."""
    kept, at = [], 0
    for a, b in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:a]
        at = max(at, b)
    return b" ".join(kept + words[at:])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 24, least_repeats: int = 3) -> DataFrame:
    """``id_col``, ``n_words``, ``runs`` and ``folded`` (the text without repeats) of every whole text.

    A run (``start``, ``length`` and ``period``, in words from 0) is a stretch
    of at least ``least_words`` words and ``least_repeats`` (3 or more) of its
    smallest period that no neighbouring word extends.  Runs come by start,
    then period, and may overlap.  ``folded`` keeps the first period of each
    and joins words by one space.  Words are split at ASCII white space.
    Null, empty and short texts have no run; every row gives one row,
    whatever its id; an empty table stays empty.  Other columns aren't read.
    """
    if least_repeats < 3 or least_words < least_repeats:
        raise ValueError("runs need at least three repeats, of at least one word each")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch, sizes, runs, texts = whole.slice(at, ROWS), [], [], []
                for text in batch.column(1):
                    words = (text.as_py() or b"").split()
                    found = word_runs(words, least_words, least_repeats)
                    sizes.append(len(words))
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                    texts.append(fold(words, found))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(runs, RUN_LIST), pa.array(texts).cast(pa.string())],
                                                 [id_col, "n_words", "runs", "folded"])

    source = docs.select(id_col, F.col(text_col).cast("binary"))
    others = T.StructType.fromDDL("n_words long, runs array<struct<start: long, length: long, period: long>>, folded string")
    return source.mapInArrow(run, T.StructType([source.schema[id_col], *others]))


def digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per text: number of runs, the one with most repeats (first in order among equals), and checksums of runs and folded text."""
    more = "CASE WHEN r.length * best.period > best.length * r.period THEN r ELSE best END"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    best = found.withColumn("best", F.expr(f"aggregate(runs, get(runs, 0), (best, r) -> {more})"))
    return best.select(id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                       F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                       F.sha2(F.expr(lines), 256).alias("runs_sha256"), F.sha2("folded", 256).alias("collapsed_sha256"))
