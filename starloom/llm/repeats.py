"""Exact removal of long passages that an earlier document already holds.

Comparing every suffix of a corpus would cost many times its size, so the
work goes where a match can be.  Documents are kept in chunks in id order
(rows of one id in a fixed order, null ids last).
Each passage of ``length`` bytes is marked by the smallest hash of the short
strings in it; equal passages have equal marks, and neighbouring passages
mostly share theirs, so a chunk's passages fall into few runs.  Only runs
whose mark occurs in more than one document can hold a match.

Those runs go to an index family, split by mark: each batch of them gets a
suffix array (its passages in text order), is merge-scanned against the
levels already there, and becomes a new level; levels of like size merge, so
there are logarithmically many.  As batches come in that order, a passage found
in a level, or earlier in its batch, is one that an earlier document holds.
Passages are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.chunks import write_chunks
from starloom.llm.store import save
from starloom.llm.words import mix

GRAM = 20
CHUNK_BYTES = 1 << 20
# Text bytes per part of the index, and passages that one suffix array holds.
PART_BYTES = 4 << 20
BATCH_PASSAGES = 1 << 20


def runs(body: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring passages with the same mark: first byte, end of the last passage, mark."""
    n = len(body) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    padded = np.concatenate([body, np.zeros(8, np.uint8)])
    grams = len(body) - GRAM + 1
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    words = np.ascontiguousarray(eight).view(np.uint64).ravel()
    low = words[:grams] * np.uint64(0x9E3779B97F4A7C15)
    low = (low ^ (low >> np.uint64(29))) + words[8:grams + 8]
    low = low * np.uint64(0xD6E8FEB86659FD93)
    low = mix((low ^ (low >> np.uint64(32))) + words[GRAM - 8:grams + GRAM - 8])
    span, width = 1, length - GRAM + 1
    while span < width:  # minima over doubling stretches
        step = min(span, width - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    whole = np.zeros(n, bool)
    for a, b in zip(bounds[:-1], bounds[1:]):
        whole[a:max(a, b - length + 1)] = True
    first = whole.copy()
    first[1:] &= ~whole[:-1] | (low[1:] != low[:-1])
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    return starts, starts + np.add.reduceat(whole, starts, dtype=np.int64) + length - 1, mix(low[starts])


class Levels:
    """Suffix arrays of passages, of geometrically growing size."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def holds(self, passages: np.ndarray) -> np.ndarray:
        """Which of the sorted ``passages`` some level has."""
        found = np.zeros(len(passages), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, passages), len(level) - 1)
            found |= level[at] == passages
        return found

    def add(self, passages: np.ndarray) -> None:
        """Take in sorted passages that no level has."""
        if len(passages):
            self.levels.append(passages)
        while len(self.levels) > 1 and len(self.levels[-2]) <= 2 * len(self.levels[-1]):
            last = self.levels.pop()
            self.levels[-1] = np.sort(np.concatenate([self.levels[-1], last]), kind="stable")


def _stretches(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... restarting for each of ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _codes(marks: np.ndarray, parts: int) -> np.ndarray:
    """Marks cut to 32 bits within each of ``parts``; part and rest are code % parts and code // parts."""
    return marks % np.uint64(parts << 32)


def _in_two(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Codes, sorted, that belong to more than one owner."""
    order = np.lexsort((owner, codes))
    codes, owner = codes[order], owner[order]
    return np.unique(codes[1:][(codes[1:] == codes[:-1]) & (owner[1:] != owner[:-1])])


def shared_marks(chunks: DataFrame, length: int, parts: int) -> DataFrame:
    """``chunk`` and ``codes``: its marks that other chunks have too, in one or more rows."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, _, marks = runs(np.frombuffer(row["body"], np.uint8), np.frombuffer(row["bounds"], np.int64), length)
                codes = np.unique(_codes(marks, parts))
                part = (codes % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                rest = (codes // np.uint64(parts)).astype(np.uint32)[order]
                ends = np.cumsum(np.bincount(part, minlength=parts))
                begins = np.concatenate([[0], ends[:-1]])
                full = np.flatnonzero(ends > begins)
                yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array([row["chunk"]] * len(full), pa.int64()), pa.array(
                    [rest[begins[i]:ends[i]].tobytes() for i in full], pa.binary())], ["part", "chunk", "codes"])

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        each = [np.frombuffer(x, np.uint32) for x in table.column("codes").to_pylist()]
        every = np.concatenate(each)
        _, which, count = np.unique(every, return_inverse=True, return_counts=True)
        again = np.split(count[which] > 1, np.cumsum([len(x) for x in each])[:-1])
        back = [x[a].astype(np.uint64) * np.uint64(parts) + np.uint64(key[0].as_py()) for x, a in zip(each, again)]
        return pa.table({"chunk": table.column("chunk"), "codes": pa.array([x.tobytes() for x in back], pa.binary())})

    asked = chunks.select("chunk", "bounds", "body").mapInArrow(ask, "part int, chunk long, codes binary")
    return asked.groupBy("part").applyInArrow(answer, "chunk long, codes binary").where(F.length("codes") > 0)


def repeated_spans(chunks: DataFrame, shared: DataFrame, length: int, parts: int) -> DataFrame:
    """``chunk`` and ``spans`` (pairs of first byte and end) of passages that an earlier document holds."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds, keys = np.frombuffer(row["bounds"], np.int64), np.frombuffer(row["keys"], np.int64)
                starts, ends, marks = runs(np.frombuffer(row["body"], np.uint8), bounds, length)
                codes = _codes(marks, parts)
                owner = keys[np.searchsorted(bounds, starts, "right") - 1]
                known = [np.frombuffer(x, np.uint64) for x in row["codes"] or []]
                chosen = np.flatnonzero(np.isin(codes, np.concatenate([_in_two(codes, owner), *known])))
                part = (codes[chosen] % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                chosen, part = chosen[order], part[order]
                out = []
                for mine in np.split(np.arange(len(chosen)), np.flatnonzero(np.diff(part)) + 1):
                    if len(mine):
                        own, texts = chosen[mine], {}
                        which = [texts.setdefault(row["body"][a:b], len(texts)) for a, b in zip(starts[own].tolist(), ends[own].tolist())]
                        out.append({"part": int(part[mine[0]]), "chunk": row["chunk"], "texts": list(texts), "which": np.array(which, np.uint32).tobytes(),
                                    "starts": starts[own].astype(np.uint32).tobytes(), "owners": owner[own].tobytes()})
                yield pa.RecordBatch.from_pylist(out, schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, levels, held, size = None, Levels(), [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if held and (row["part"] != part or size >= BATCH_PASSAGES):
                    yield scan(held, levels)
                    held, size = [], 0
                if row["part"] != part:
                    part, levels = row["part"], Levels()
                held.append(row)
                size += sum(map(len, row["texts"])) - (length - 1) * len(row["texts"])
        if held:
            yield scan(held, levels)

    def scan(rows: list[dict], levels: Levels) -> pa.RecordBatch:
        texts: dict[bytes, int] = {}
        which = [np.array([texts.setdefault(t, len(texts)) for t in r["texts"]])[np.frombuffer(r["which"], np.uint32)] for r in rows]
        owners = [np.frombuffer(r["owners"], np.int64) for r in rows]
        _, first = np.unique(np.concatenate(which), return_index=True)
        owner = np.concatenate(owners)[first]  # rows and runs are in key order
        sizes = np.fromiter(map(len, texts), np.int64)
        count, begin = sizes - length + 1, np.cumsum(sizes) - sizes
        body = np.frombuffer(b"".join(texts), np.uint8)
        place = np.repeat(begin, count) + _stretches(count)
        passages = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(body, length)[place]).view(f"S{length}").ravel()
        array = np.argsort(passages, kind="stable")
        ordered = passages[array]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        unique = ordered[new]
        held = levels.holds(unique)
        levels.add(unique[~held])
        least = np.minimum.reduceat(np.repeat(owner, count)[array], np.flatnonzero(new))
        least[held] = np.iinfo(np.int64).min
        holder = np.empty(len(passages), np.int64)  # smallest key that has the passage
        holder[array] = least[np.cumsum(new) - 1]
        at = np.cumsum(count) - count
        spans = []
        for r, w, o in zip(rows, which, owners):
            n = count[w]
            step = _stretches(n)
            repeat = holder[np.repeat(at[w], n) + step] < np.repeat(o, n)
            start = np.unique((np.repeat(np.frombuffer(r["starts"], np.uint32).astype(np.int64), n) + step)[repeat])
            cut = np.flatnonzero(np.diff(start) > 1)
            pairs = np.stack([start[np.concatenate([[0], cut + 1])], start[np.append(cut, -1)] + length], 1) if len(start) else start
            spans.append(pairs.astype(np.uint32).tobytes())
        return pa.RecordBatch.from_arrays([pa.array([r["chunk"] for r in rows], pa.int64()), pa.array(spans, pa.binary())], ["chunk", "spans"])

    schema = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("texts", pa.list_(pa.binary())), ("which", pa.binary()),
                        ("starts", pa.binary()), ("owners", pa.binary())])
    asked = (chunks.join(shared.groupBy("chunk").agg(F.collect_list("codes").alias("codes")), "chunk", "left")
             .select("chunk", "keys", "bounds", "body", "codes")
             .mapInArrow(ask, "part int, chunk long, texts array<binary>, which binary, starts binary, owners binary"))
    return (asked.repartition("part").sortWithinPartitions("part", "chunk").mapInArrow(index, "chunk long, spans binary")
            .where(F.length("spans") > 0))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                   whole_characters: bool = False) -> DataFrame:
    """Every document without the bytes of passages that an earlier document holds.

    A byte goes if it lies in a string of ``length`` bytes that also starts in
    an earlier document; strings are judged on the input and never cross
    documents.  Smaller ids are earlier, null ids come last, and rows that
    share an id are documents of their own, in a fixed order.  Returns ``id_col``, ``kept`` (the remaining UTF-8 bytes,
    which may end within a character), ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed stretches) and ``row`` (the other columns).  Null and short texts lose
    nothing; an empty table stays empty.  With ``whole_characters``, a
    character that loses a byte goes entirely, so that ``kept`` is valid text.
    """
    chunks = write_chunks(docs, id_col, text_col, CHUNK_BYTES, in_order=True)
    total = chunks.agg(F.sum("size")).first()[0] or 0
    parts = max(1, total // PART_BYTES)
    shared = save(shared_marks(chunks, length, parts), "shared-marks")
    spans = save(repeated_spans(chunks, shared, length, parts), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, others in zip(batch.drop_columns(["rows"]).to_pylist(), batch.column("rows")):
                body, bounds = np.frombuffer(row["body"], np.uint8), np.frombuffer(row["bounds"], np.int64)
                depth = np.zeros(len(body) + 1, np.int32)
                for pairs in row["spans"] or []:
                    pairs = np.frombuffer(pairs, np.uint32).reshape(-1, 2)
                    np.add.at(depth, pairs[:, 0], 1)
                    np.add.at(depth, pairs[:, 1], -1)
                gone = np.cumsum(depth[:-1]) > 0
                if whole_characters and gone.any():
                    begins = (body & 0xC0) != 0x80
                    begins[bounds[:-1][bounds[:-1] < len(body)]] = True
                    begins = np.flatnonzero(begins)
                    gone = np.repeat(np.logical_or.reduceat(gone, begins), np.diff(begins, append=len(body)))
                kept = [body[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])]
                breaks = [int(np.count_nonzero(np.diff(gone[a:b].view(np.int8), prepend=0) > 0)) for a, b in zip(bounds, bounds[1:])]
                size = np.diff(bounds)
                yield pa.RecordBatch.from_arrays([pa.array(kept, pa.binary()), pa.array(size), pa.array(size - [len(k) for k in kept]),
                                                  pa.array(breaks, pa.int64()), others.values], ["kept", "n_bytes", "n_removed", "n_spans", "row"])

    schema = T.StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")
    left = (chunks.join(spans.groupBy("chunk").agg(F.collect_list("spans").alias("spans")), "chunk", "left")
            .select("bounds", "body", "spans", "rows").mapInArrow(cut, schema.add("row", chunks.schema["rows"].dataType.elementType)))
    return left.select(F.col("row")[id_col].cast("long").alias(id_col), "*")
