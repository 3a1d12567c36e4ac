"""Texts cut into tokens by two tokenizers, aligned by the bytes that these cover.

The tokens of both are intervals over the same bytes.  Ordered by where they
start, with the largest end so far kept beside them, a group of tokens ends
wherever the next one starts at that end.  Within a group each further start
makes one new overlap: the token that starts there with the other tokenizer's
current one.

How many documents link two ids, over the whole corpus, tells which links are
usual.  Documents are counted in batches, so what travels is each batch's
distinct pairs of ids, not the links themselves.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.packing import SPLIT
from starloom.llm.store import save

SPACE = "▁"
# A space with white space beside it; in texts without one, spaces alone cut words.
WIDE = re.compile(r" (?:(?<=\s )|(?=\s|$))")
CUT = re.compile(r"(?<=\S) (?=\S)")
# Words that a process remembers, characters aligned at once, and links counted at once.
KNOWN_WORDS = 600_000
SLICE_CHARS = 1 << 19
BATCH_LINKS = 1 << 20
# Ids take 20 bits each where two share a number.
MASK = (1 << 20) - 1


class Tokenizers:
    """Ids of two tokenizers, byte-level (A) and SentencePiece (B), for texts with a space put before them.

    Neither joins a space to what stands before it, so words with their
    leading space are encoded one by one and remembered.
    """

    def __init__(self, ranks_path: str, model_path: str) -> None:
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode_a = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.spelled = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[list(ranks.values())] = list(map(len, ranks))
        self.sizes_b = np.array(list(map(len, self.spelled)))
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.foreign: set[str] = set()

    @classmethod
    @lru_cache(maxsize=1)
    def load(cls, ranks_path: str, model_path: str) -> Tokenizers:
        """Read both vocabularies, once per process."""
        return cls(ranks_path, model_path)

    def learn(self, words: list[str]) -> None:
        """Encode new words; ``foreign`` keeps those that B can't spell back."""
        for word, ids in zip(words, self.model.encode(words, num_threads=1)):
            whole = " " + word
            self.known[word] = array("i", self.encode_a(whole)).tobytes(), array("i", ids).tobytes()
            if b"".join([self.spelled[i] for i in ids]) != whole.encode():
                self.foreign.add(word)

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Ids of each text after a space, as 32-bit values; none if it is empty or B's ids don't spell it."""
        split = [(CUT.split(text) if WIDE.search(" " + text) else text.split(" ")) if text else [] for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
            self.foreign.clear()
        self.learn(list(set().union(*split).difference(self.known)))
        for words in split:
            if words and self.foreign.isdisjoint(words):
                yield tuple(map(b"".join, zip(*map(self.known.__getitem__, words))))
            else:
                yield b"", b""


def coalesce(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two rows of token sizes that cover the same bytes.

    Returns each group's first token of A and of B, and the tokens of A and
    of B that overlap, pair by pair in order.
    """
    end = np.concatenate([np.cumsum(sizes_a), np.cumsum(sizes_b)])
    start = end - np.concatenate([sizes_a, sizes_b])
    of_b = np.arange(len(start)) >= len(sizes_a)
    order = np.lexsort((of_b, start))
    reach = np.maximum.accumulate(end[order])
    breaks = start[order] >= np.concatenate([[0], reach[:-1]])
    now_b = np.cumsum(of_b[order]) - 1
    now_a = np.arange(len(order)) - now_b - 1
    # Tokens of A come first among equal starts, so at a break B's token is the one after.
    return now_a[breaks], now_b[breaks] + 1, now_a[~breaks], now_b[~breaks]


def _lists(values: pa.Array, firsts: np.ndarray) -> pa.ListArray:
    """Lists that begin at ``firsts`` and run up to the next."""
    return pa.ListArray.from_arrays(pa.array(np.append(firsts, len(values)), pa.int32()), values)


def write_groups(groups: pa.StructArray) -> pa.StringArray:
    """Each group as text: ids of A by commas, a bar, ids of B by commas."""
    sides = [pc.binary_join(_lists(lists.flatten().cast(pa.string()), np.asarray(lists.offsets)[:-1]), ",") for lists in groups.flatten()]
    return pc.binary_join_element_wise(*sides, "|")


def align(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None, model_path: str | None = None,
          written: bool = False) -> DataFrame:
    """``id_col``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` and ``links`` of every whole text, with a space put before it.

    A group holds the ids of A (``a``) and B (``b``) between two places where
    tokens of both end; ``written`` gives all groups as one text instead, like
    ``5,7|6;8|9,4``, which moves faster.  ``links`` has three arrays: distinct pairs of
    ids (``a`` and ``b``) and how many ``times`` their tokens overlap.
    Strings of special tokens are ordinary text.  ``ranks_path`` names A's
    rank file and ``model_path`` B's SentencePiece model (defaults:
    ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in the folder
    TOKENIZER_DIR); executors read both.  Null and empty texts, and those with characters
    that B rewrites, have no groups or links.  Every row gives one row, whatever its id;
    an empty table stays empty.  Other columns aren't read.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = ranks_path or os.path.join(folder, "byte_bpe_50k.tiktoken"), model_path or os.path.join(folder, "piece_bpe_32k.model")

    def aligned(ids: pa.Array, texts: list[str | None], names: list[str]) -> pa.RecordBatch:
        tokenizers = Tokenizers.load(*paths)
        packed_a, packed_b = zip(*tokenizers.encode([t or "" for t in texts]))
        a, b = np.frombuffer(b"".join(packed_a), np.int32), np.frombuffer(b"".join(packed_b), np.int32)
        first = np.cumsum([0, *map(len, packed_a)]) // 4  # each text's first token of A
        group_a, group_b, link_a, link_b = coalesce(tokenizers.sizes_a[a], tokenizers.sizes_b[b])
        groups = pa.StructArray.from_arrays([_lists(pa.array(a), group_a), _lists(pa.array(b), group_b)], ["a", "b"])
        text = np.searchsorted(first, link_a, "right") - 1
        pair, times = np.unique(text << 40 | a[link_a].astype(np.int64) << 20 | b[link_b], return_counts=True)
        per_text = np.searchsorted(pair >> 40, np.arange(len(texts)))
        links = [_lists(pa.array(x, pa.int32()), per_text) for x in (pair >> 20 & MASK, pair & MASK, times)]
        per_text = np.searchsorted(group_a, first[:-1])
        out = _lists(write_groups(groups) if written else groups, per_text)
        sizes = [np.diff(first), np.array(list(map(len, packed_b))) // 4, np.diff(per_text, append=len(groups))]
        return pa.RecordBatch.from_arrays([ids, *[pa.array(n, pa.int64()) for n in sizes], pc.binary_join(out, ";") if written else out,
                                           pa.StructArray.from_arrays(links, ["a", "b", "times"])], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            at, chars = 0, 0
            for i, text in enumerate(texts, 1):
                chars += len(text or "")
                if chars >= SLICE_CHARS or i == len(texts):
                    yield aligned(batch.column(0).slice(at, i - at), texts[at:i], [id_col, *found.names])
                    at, chars = i, 0

    source = docs.select(id_col, F.col(text_col).cast("string"))
    shape = "string" if written else "array<struct<a: array<int>, b: array<int>>>"
    found = T.StructType.fromDDL(f"n_a long, n_b long, n_groups long, groups {shape}, links struct<a: array<int>, b: array<int>, times: array<int>>")
    return source.mapInArrow(run, T.StructType([source.schema[id_col], *found]))


def count_links(aligned: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents by batch, the distinct pairs of each batch, and how many documents link each pair.

    The first table has ``batch``, the document's ``_key``, and for each of its links the
    pair's place in the batch (``places``) and ``times``.  The second has ``batch``, ``pos`` (the
    place) and the pair (``a``, ``b``).  The third has ``a``, ``b``, ``documents`` and ``best``:
    whether no other id of B is linked to ``a`` in more.  No row holds more than one
    document's links, as Spark reads thousands of rows at once.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def fill(n: int, columns: dict) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in kinds], schema=kinds)

        def batch() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).combine_chunks()
            keys, links = rows.column("_key").combine_chunks(), rows.column("links").combine_chunks()
            a, b, times = links.flatten()
            key = a.flatten().to_numpy().astype(np.int64) << 20 | b.flatten().to_numpy()
            pairs, place, n = np.unique(key, return_inverse=True, return_counts=True)
            name = lambda size: pa.array(np.full(size, keys[0].as_py()))
            firsts = np.cumsum([0, *a.value_lengths().to_pylist()])[:-1]
            yield fill(len(keys), {"batch": name(len(keys)), "_key": keys, "places": _lists(pa.array(place), firsts), "times": _lists(times.flatten(), firsts)})
            found = {"batch": name(len(pairs)), "pos": np.arange(len(pairs)), "a": pairs >> 20, "b": pairs & MASK, "n": n}
            yield fill(len(pairs), {c: pa.array(x) for c, x in found.items()})

        size = 0
        for part in batches:
            for at in range(0, len(part), 200):
                held.append(part.slice(at, 200))
                size += pc.sum(pc.list_value_length(held[-1].column("links").field("a"))).as_py()
                if size >= BATCH_LINKS:
                    yield from batch()
                    held, size = [], 0
        if held:
            yield from batch()

    ints = pa.list_(pa.int32())
    kinds = pa.schema([("batch", pa.int64()), ("_key", pa.int64()), ("places", ints), ("times", ints), *[(c, pa.int32()) for c in ("pos", "a", "b", "n")]])
    schema = "batch long, _key long, places array<int>, times array<int>, pos int, a int, b int, n int"
    gathered = save(aligned.select("_key", "links").mapInArrow(gather, schema), "link-batches")
    asked = gathered.where("pos IS NOT NULL")
    pairs = save(asked.groupBy("a", "b").agg(F.sum("n").alias("documents")), "link-counts")
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    usual = pairs.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))
    return gathered.where("_key IS NOT NULL").select("batch", "_key", "places", "times"), asked.select("batch", "pos", "a", "b"), usual


def weigh(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` (links that are their A id's usual ones) and ``count_sum`` instead of ``links``.

    A link's count is the number of rows that have it; ``count_sum`` adds the
    counts of all links.  Columns of these names, and ``_key``, are replaced.
    """
    def add_up(batch: pa.Table, found: pa.Table) -> pa.Table:
        places, times = (batch.column(c).combine_chunks() for c in ("places", "times"))
        ends = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())])
        places, times = places.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        at = found.column("pos").to_numpy()
        documents, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        documents[at], best[at] = found.column("documents").to_numpy(), found.column("best").to_numpy()
        sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) for x in (times, times * best[places], times * documents[places])]
        return pa.table([batch.column("_key"), *map(pa.array, sums)], ["_key", *totals])

    totals = ["n_links", "n_best", "count_sum"]
    rows = save(aligned.drop("_key", *totals).withColumn("_key", F.monotonically_increasing_id()), "aligned")
    gathered, asked, pairs = count_links(rows.where(F.size("links.a") > 0))
    found = asked.join(pairs, ["a", "b"]).select(F.col("batch").alias("of"), "pos", "documents", "best")
    # A task holds one batch at a time, however many it has.
    done = gathered.groupBy("batch").cogroup(found.groupBy("of")).applyInArrow(add_up, "_key long, n_links long, n_best long, count_sum long")
    return rows.drop("links").join(done, "_key", "left").drop("_key").fillna(0, totals)
