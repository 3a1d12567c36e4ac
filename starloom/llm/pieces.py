"""SentencePiece encoding and decoding of whole texts in numpy batches.

Distinct words of equal length advance together.  Hashes of their substrings
probe the sorted hashes of the vocabulary's pieces.  For unigram models a
batched Viterbi search keeps, per position, the best total score and the
piece that reached it.  Byte-pair models don't maximise a total; there each
step merges every word's best-scoring neighbours, which gives the ids that
such models define.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
# A word with the spaces before it; no piece has a space after another character.
WORD = re.compile(" *[^ ]+| +$")
# Words that a process remembers, and texts that it works on at once.
KNOWN_WORDS = 400_000
ROWS = 250
BASE = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """Pieces with scores; ``scores`` of None mark pieces that texts never match (control, byte and unknown pieces)."""

    def __init__(self, pieces: list[str], scores: list[float | None], byte_ids: list[int], merges: bool) -> None:
        self.pieces, self.byte_ids, self.merges = pieces, byte_ids, merges
        plain = [i for i, s in enumerate(scores) if s is not None]
        self.longest = max((len(pieces[i]) for i in plain), default=1)
        self.powers = np.cumprod(np.full(1 << 12, BASE, np.uint64))
        keys = np.zeros(max(1, len(plain)), np.uint64)
        sizes = np.array([len(pieces[i]) for i in plain], np.int64)
        for size in np.unique(sizes).tolist():
            same = np.flatnonzero(sizes == size)
            keys[same] = self._sums(self._characters("".join(pieces[plain[i]] for i in same.tolist()), size))[:, -1]
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain or [0])[order]
        self.scores = np.array([scores[i] for i in plain] or [-np.inf])[order]
        # Most substrings are no piece; a look at their first bits tells so without a search.
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.keys >> np.uint64(44)] = True
        self.spelled = [p.encode() for p in pieces]
        for b, i in enumerate(byte_ids):
            self.spelled[i] = bytes([b])
        self.known: dict[str, bytes] = {}

    @classmethod
    @lru_cache(maxsize=1)
    def load(cls, path: str) -> Vocabulary:
        """Read a model file, once per process.  Whole scores that never rise from piece to piece are merge ranks."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        odd = [model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        scores = [None if o else model.get_score(i) for i, o in zip(ids, odd)]
        plain = [s for s in scores if s is not None and s > -1e8]  # below: pieces that merge last
        return cls([model.id_to_piece(i) for i in ids], scores, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
                   merges=all(a >= b == int(b) for a, b in zip(plain, plain[1:])))

    @staticmethod
    def _characters(text: str, size: int) -> np.ndarray:
        """Code points of words of ``size`` characters written end to end, one row per word."""
        return np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, size).astype(np.uint64)

    def _sums(self, chars: np.ndarray) -> np.ndarray:
        """Prefix hashes of rows of characters, one more column than these."""
        sums = np.zeros((len(chars), chars.shape[1] + 1), np.uint64)
        for i in range(chars.shape[1]):
            sums[:, i + 1] = sums[:, i] * BASE + chars[:, i] + np.uint64(1)
        return sums

    def probe(self, sums: np.ndarray, rows: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of the pieces from ``a`` to ``b`` (columns of the prefix hashes), -inf and -1 where there is none."""
        key = sums[rows, b] - sums[rows, a] * self.powers[b - a - 1]
        score, ids = np.full(key.shape, -np.inf), np.full(key.shape, -1)
        likely = self.likely[key >> np.uint64(44)]
        key = key[likely]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[at] == key
        score[likely], ids[likely] = np.where(found, self.scores[at], -np.inf), np.where(found, self.ids[at], -1)
        return score, ids

    def viterbi(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best-scoring segmentation of each word: word number, first and last cut of every piece."""
        n, size = sums.shape[0], sums.shape[1] - 1
        best, back = np.full((n, size + 1), -np.inf), np.zeros((n, size + 1), np.int64)
        best[:, 0] = 0
        lost = self.scores.min(initial=0) - 10 if len(self.scores) else -10  # a character without a piece
        for end in range(1, size + 1):
            for start in range(max(0, end - self.longest), end):
                score, _ = self.probe(sums, np.arange(n), np.full(n, start), np.full(n, end))
                total = best[:, start] + np.where((score == -np.inf) & (end - start == 1), lost, score)
                better = total > best[:, end]
                best[better, end], back[better, end] = total[better], start
        cuts = []
        for row in back.tolist():
            cut = [size]
            while cut[-1]:
                cut.append(row[cut[-1]])
            cuts.append(cut[::-1])
        return tuple(np.array([x for x in zip(*[(i, a, b) for i, c in enumerate(cuts) for a, b in zip(c, c[1:])])]))

    def merge(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What is left after merging each word's best-scoring neighbours, leftmost first, while any are a piece; as ``viterbi``."""
        done = []
        left, bounds = np.arange(len(sums)), np.tile(np.arange(sums.shape[1]), (len(sums), 1))
        score, _ = self.probe(sums, left[:, None], bounds[:, :-2], bounds[:, 2:])
        while len(left):
            best, going = np.zeros(len(left), int), np.zeros(len(left), bool)
            if score.shape[1]:
                best = score.argmax(axis=1)
                going = score[np.arange(len(left)), best] > -np.inf
            final = bounds[~going]
            done.append((np.repeat(left[~going], final.shape[1] - 1), final[:, :-1].ravel(), final[:, 1:].ravel()))
            left, bounds, score, best = left[going], bounds[going], score[going], best[going]
            if len(left):
                bounds = bounds[np.arange(bounds.shape[1]) != best[:, None] + 1].reshape(len(left), -1)
                score = score[np.arange(score.shape[1]) != best[:, None]].reshape(len(left), -1)
                for pair in (best - 1, best):  # only the merged piece has new neighbours
                    row = np.flatnonzero((pair >= 0) & (pair < score.shape[1]))
                    at = pair[row]
                    score[row, at], _ = self.probe(sums, left[row], bounds[row, at], bounds[row, at + 2])
        row, a, b = map(np.concatenate, zip(*done))
        order = np.argsort(row, kind="stable")
        return row[order], a[order], b[order]

    def learn_words(self, words: set[str]) -> None:
        """Encode words not met before, those of equal length together."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        by_length: dict[int, list[str]] = {}
        for word in words.difference(self.known):
            by_length.setdefault(len(word), []).append(word)
        for size, same in by_length.items():
            if size >= len(self.powers):
                self.powers = np.cumprod(np.full(2 * size, BASE, np.uint64))
            text = "".join(same).replace(" ", SPACE)
            sums = self._sums(self._characters(text, size))
            row, a, b = self.merge(sums) if self.merges else self.viterbi(sums)
            _, ids = self.probe(sums, row, a, b)
            ends = np.cumsum(np.bincount(row, minlength=len(same)))
            packed, cuts = ids.astype(np.int32).tobytes(), (ends * 4).tolist()
            self.known.update(zip(same, [packed[x:y] for x, y in zip([0, *cuts], cuts)]))
            for i in np.unique(row[ids < 0]).tolist():  # characters without a piece become bytes
                own: list[int] = []
                first = ends[i - 1] if i else 0
                for k, start, end in zip(ids[first:ends[i]].tolist(), a[first:ends[i]].tolist(), b[first:ends[i]].tolist()):
                    own += [k] if k >= 0 else [self.byte_ids[x] for x in text[i * size + start:i * size + end].encode()]
                self.known[same[i]] = np.array(own, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts; a space is put before each, as the format asks."""
        split = [WORD.findall(" " + t) if t else [] for t in texts]
        self.learn_words({w for words in split for w in words})
        return [np.frombuffer(b"".join([self.known[w] for w in words]), np.int32) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, without the space put before it; the format turns U+2581 into a space."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")[1:]


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """``id_col`` and ``ids`` of every whole text.

    ``model_path`` names a SentencePiece model that doesn't rewrite its input
    (default: ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR); executors
    read it too.  Null and empty texts have no ids.
    """
    path = _vocabulary(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.load(path)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                found = vocabulary.encode([t or "" for t in part.column(1).to_pylist()])
                bounds = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(found), pa.int32()))], [id_col, "ids"])

    source = docs.select(id_col, F.col(text_col).cast("string"))
    return source.mapInArrow(run, source.select(id_col).schema.add("ids", T.ArrayType(T.IntegerType())))


def decode_ids(encoded: DataFrame, ids_col: str = "ids", text_col: str = "decoded", model_path: str | None = None) -> DataFrame:
    """``encoded`` with the text that its ids stand for; null ids give an empty text."""
    path = _vocabulary(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.load(path)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                texts = pa.array([vocabulary.decode(i or []) for i in part.column(ids_col).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, text_col])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField(text_col, T.StringType())]))
