"""Best-fit packing of tokenised documents into sequences of fixed length.

Pieces are packed where they are: each task best-fits bounded loads of them.
Bins that no remaining bin fits into are done.  The others become items
themselves and meet the leftovers of other tasks for further best-fit rounds,
in as many tasks as their number needs.  Only lengths and ids travel; tokens never do.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.store import save

# Items that one best-fit pass holds at once, and the token words kept for reuse.
LOAD = 200_000
KNOWN_WORDS = 300_000
# Rounds of meeting other tasks' leftovers, and underfull bins that one task then takes.
ROUNDS = 4
BINS_PER_TASK = 50_000
# How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Byte-level BPE ids of texts, with the ids of whole words remembered.

    A split never joins text across a single space between two words, so
    words with their leading space can be encoded one by one.  Texts where
    spaces meet other white space are encoded whole, as are those that hold
    an added token (such as an end-of-text mark), which has an id of its own.
    The tokenizer's JSON file beside the ranks, of the same name, lists them.
    """

    def __init__(self, ranks_path: str) -> None:
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as tokenizer:
            added = {t["content"]: t["id"] for t in json.load(tokenizer)["added_tokens"]}
        self.added = list(added)
        encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.encode = partial(encoding.encode, allowed_special="all")
        self.encode_word = encoding.encode_ordinary  # faster, but blind to added tokens
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit values."""
        words = text.split(" ")
        if any(token in text for token in self.added) or any(not w or w[0].isspace() or w[-1].isspace() for w in words):
            return np.array(self.encode(text), "<u4").tobytes()
        words[1:] = [" " + w for w in words[1:]]
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = np.array(self.encode_word(word), "<u4").tobytes()
        return b"".join([known[w] for w in words])


def pieces(docs: DataFrame, id_col: str, text_col: str, length: int, end_id: int, ranks_path: str) -> DataFrame:
    """Documents as pieces of at most ``length`` tokens: id, piece, start, length and the ids' CRC-32.

    ``end_id`` closes each document.  Only longer documents are cut; then the
    first piece takes what is over.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % length or length, n + 1, length)] if n > length else [0, n]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECE_TYPES)], names)

    names = [id_col, "piece", "start", "length", "ids_crc32"]
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, f"`{id_col}` long, piece int, start long, length long, ids_crc32 long")


PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: largest item first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a bin with room r is open
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        room -= size
        if room:
            by_room.setdefault(room, []).append(chosen)
            rooms |= 1 << room
    return bins


def _merge(capacity: int):
    """A best-fit pass over bins given as their members and total size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def packed() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            members, sizes = table.column("members").combine_chunks(), table.column("size").to_pylist()
            found = best_fit(sizes, capacity)
            order = members.take(pa.array([i for b in found for i in b], pa.int64()))
            ends = np.cumsum([0, *map(len, found)])
            bounds = np.asarray(order.offsets)[ends]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), order.values)
            out = pa.table({"members": lists, "size": pa.array([sum(sizes[i] for i in b) for b in found], pa.int64())})
            yield from out.to_batches(max_chunksize=20_000)

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= LOAD:
                yield from packed()
                held = []
        if held:
            yield from packed()

    return run


def pack(items: DataFrame, key: list[str], length_col: str, capacity: int, slack: int = 0) -> DataFrame:
    """Place items (at most ``capacity`` long): ``items`` with ``sequence_id`` and ``offset``.

    Bins with at most ``slack`` of room left take part in no further round.
    Sequences are gapless from offset 0.  Items of length 0 or an empty
    table are fine.  ``key`` must tell the items apart.
    """
    member = F.struct(*key, F.col(length_col).cast("long").alias("_size"))
    bins = items.select(F.array(member).alias("members"), F.col(length_col).cast("long").alias("size"))
    schema = bins.schema
    bins, done = save(bins.mapInArrow(_merge(capacity), schema), "bins"), []
    for _ in range(ROUNDS):
        open_bins = bins.where(F.col("size") < capacity - slack)
        least = open_bins.agg(F.min("size")).first()[0] or 0
        fits = F.col("size") <= min(capacity - least, capacity - slack - 1)
        left = bins.where(fits).count()
        if left < 2:
            break
        done.append(bins.where(~fits))
        tasks = -(-left // BINS_PER_TASK)
        bins = save(bins.where(fits).repartition(tasks, F.xxhash64("members")).mapInArrow(_merge(capacity), schema), "bins")
        if tasks == 1:
            break
    full = reduce(DataFrame.unionByName, [*done, bins])
    full = save(full.select(F.monotonically_increasing_id().alias("sequence_id"), "members"), "sequences")
    before = F.expr("transform(sequence(1, size(members)), i -> struct(members[i - 1] AS m, "
                    "aggregate(slice(members, 1, i - 1), 0L, (a, m) -> a + m._size) AS offset))")
    placed = full.select("sequence_id", F.explode(before).alias("p"))
    return placed.select(*[F.col(f"p.m.{k}").alias(k) for k in key], "sequence_id", F.col("p.offset").alias("offset"))


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, end_id: int = 0,
                   ranks_path: str | None = None) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    ``ranks_path`` names the vocabulary's rank file (default: the file
    ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR), with its JSON file
    beside it; executors read both.  Null and empty texts give one piece that holds ``end_id`` alone.
    Ids may be null or repeated: every row is packed once, by a key of its
    pieces.  An empty table gives an empty result.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = pieces(docs, id_col, text_col, length, end_id, ranks_path)
    cut = save(found.withColumn("_key", F.monotonically_increasing_id()), "pieces")
    return cut.join(pack(cut, ["_key"], "length", length), "_key").drop("_key")
