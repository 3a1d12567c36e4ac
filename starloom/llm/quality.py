"""Quality rules whose cutoffs are proven on labelled documents.

Each rule compares one share (symbols, capitals, repeated lines, repeated
words) with a cutoff.  For every stratum a rule's cutoffs are tried from the
most lenient to the strictest on documents labelled good.  A cutoff holds if
an exact binomial test shows that it rejects at most ``risk / number of
rules`` of good documents.  The walk stops at the first cutoff that fails, so
trying many costs no confidence; the strata and rules tested side by side
share the error level equally (Bonferroni).  Together the rules then reject
at most ``risk`` of a stratum's good documents, with confidence
``1 - error``.  Strata with too few labels to prove anything by themselves
form one pool with cutoffs of its own.  Its guarantee holds for the good
documents of the pool taken together, not for each stratum in it.  Only if
all labels together are too few do these rules reject nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, lgamma, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.store import save, text_slices
from starloom.llm.words import SPACES, mix, word_hashes

SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
CAPITALS = bytes(range(65, 91))
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]
# Share that each rule looks at: (count, per which count).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.04)


def repeated_words(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, the words inside WINDOW-word windows that occur twice or more in it."""
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return np.zeros(n_texts, np.int64)
    key = text[:n].astype(np.uint64)
    for i in range(WINDOW):
        key = mix(key) + hashes[i:n + i]
    whole = np.flatnonzero(text[:n] == text[WINDOW - 1:])
    order = whole[np.argsort(key[whole])]
    same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    covered = np.zeros(len(hashes), bool)
    twice = np.concatenate([order[same], order[same + 1]])
    for i in range(WINDOW):
        covered[twice + i] = True
    return np.bincount(text[covered], minlength=n_texts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, body, bounds in text_slices(batch, "_text"):
            n = rows.stop - rows.start
            hashes, text = word_hashes(body, bounds)
            out = {"n_words": np.bincount(text, minlength=n), "n_repeat_words": repeated_words(hashes, text, n)}
            plain = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                t = body[a:b].tobytes()
                lines = [x for x in t.split(b"\n") if x.strip()]
                plain.append((len(t.translate(None, SPACES + CONTINUATION)), len(t) - len(t.translate(None, SYMBOLS)),
                              len(lines) - len(set(lines)), len(t) - len(t.translate(None, CAPITALS)), len(lines)))
            for name, column in zip(["word_chars", "n_symbols", "n_dup_lines", "n_capitals", "n_lines"], zip(*plain)):
                out[name] = column
            kept = batch.slice(rows.start, n).drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *[pa.array(out[c], pa.int64()) for c in COUNTS]],
                                             [*kept.schema.names, *COUNTS])


def text_counts(docs: DataFrame, id_col: str, text_col: str, stratum: Column | None, whole_rows: bool = False) -> DataFrame:
    """Id, ``stratum`` and COUNTS of every whole text (a null text has none of anything).

    A null stratum counts as ``''``.  With ``whole_rows``, ``row`` holds all columns of ``docs``.
    """
    stratum = F.lit("all") if stratum is None else F.coalesce(stratum.cast("string"), F.lit(""))
    row = [F.struct("*").alias("row")] if whole_rows else []
    source = docs.select(F.col(id_col), stratum.alias("stratum"), F.col(text_col).cast("binary").alias("_text"), *row)
    kept = source.drop("_text").schema
    for name in COUNTS:
        kept = kept.add(name, "long")
    return source.mapInArrow(_count, kept)


def share(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed downwards from the term at k."""
    if k >= n:
        return 1.0
    if k >= n * p:  # the test can't succeed at or above the mean
        return 1.0
    term = exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return min(1.0, total)


def proven_cutoff(rejected: list[int], good: int, risk: float, error: float) -> float | None:
    """The strictest of CUTOFFS reached before one fails the test; None if the first fails.

    ``rejected[i]`` of ``good`` good documents exceed ``CUTOFFS[i]``.
    """
    best = None
    for cutoff, k in zip(CUTOFFS, rejected):
        if binomial_tail(int(k), int(good), risk) > error:
            break
        best = cutoff
    return best


def stand_alone(good: dict[str, int], others: int | None, risk: float, error: float) -> list[str]:
    """The strata that have cutoffs of their own; all others are pooled.

    ``good`` counts the good labels of the strata that may have enough, and
    ``others`` those of all further strata (None if there are none).  While
    the pool has too few, the smallest stratum outside joins it.  Only label
    counts decide, never the shares that are tested afterwards.
    """
    own = sorted(good, key=lambda s: (-good[s], s))
    while own:
        need = smallest_holdout(risk, error, len(own) + (others is not None))
        if good[own[-1]] >= need and (others is None or others >= need):
            break
        others = (others or 0) + good[own.pop()]
    return own


def learn_cutoffs(counts: DataFrame, labels: DataFrame, id_col: str, good: Column, risk: float, error: float) -> DataFrame:
    """One row per stratum: the cutoff for each rule proven for it or for its pool, null where none is."""
    exceeded = [F.sum((share(r) > c).cast("long")).alias(f"{r}_{i}") for r in RULES for i, c in enumerate(CUTOFFS)]
    holdout = labels.where(good).select(id_col).distinct()
    tried = save(counts.join(holdout, id_col).groupBy("stratum").agg(F.count(F.lit(1)).alias("good"), *exceeded), "quality-strata")
    strata = save(counts.select("stratum").distinct(), "strata")
    enough = tried.where(F.col("good") >= smallest_holdout(risk, error))  # at most one per so many labels
    large = {r["stratum"]: r["good"] for r in enough.select("stratum", "good").collect()}
    others = (tried.agg(F.sum("good")).first()[0] or 0) - sum(large.values())
    own = stand_alone(large, others if strata.count() > len(large) else None, risk, error)
    tests = len(own) + (strata.count() > len(own))
    pool = F.when(F.col("stratum").isin(own), F.col("stratum")).alias("pool")  # null: the common one
    pooled = tried.groupBy(pool).agg(*[F.sum(c).alias(c) for c in tried.columns if c != "stratum"])

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [[r["pool"], *[proven_cutoff([r[f"{rule}_{i}"] for i in range(len(CUTOFFS))], r["good"],
                                                   risk / len(RULES), error / (len(RULES) * tests))
                                  for rule in RULES]] for r in frame.to_dict("records")]
            yield pd.DataFrame(rows, columns=["pool", *RULES]).astype(dict.fromkeys(RULES, "float64"))

    cutoffs = pooled.mapInPandas(choose, "pool string, " + ", ".join(f"{r} double" for r in RULES))
    members = strata.select("stratum", pool.alias("member"))
    return members.join(F.broadcast(cutoffs), F.col("member").eqNullSafe(F.col("pool")), "left").select("stratum", *RULES)


def _judged(counts: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``counts`` with their stratum's cutoffs, ``base_failed`` and ``kept``."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    verdict = ~failed
    for rule in RULES:
        verdict = verdict & F.coalesce(share(rule) <= F.col(rule), F.lit(True))
    return counts.join(cutoffs, "stratum", "left").withColumn("base_failed", failed).withColumn("kept", verdict)


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          stratum: Column | None = None, good: Column | None = None, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every document.

    ``base_failed`` marks texts under 10 words and those where over a fifth
    of the words repeat; ``kept`` also needs every proven rule to pass.
    ``labels`` marks good documents by the condition ``good`` (``quality =
    1``).  A null stratum is a stratum of its own; a null or empty text has
    no words and fails; a document id given twice is judged row by row;
    an empty table gives an empty result.
    """
    good = F.col("quality") == 1 if good is None else good
    counts = save(text_counts(docs, id_col, text_col, stratum), "quality-counts")
    judged = _judged(counts, learn_cutoffs(counts, labels, id_col, good, risk, error))
    return judged.select(id_col, *COUNTS[:5], "base_failed", "kept", "stratum", *[F.col(r).alias(f"{r}_cutoff") for r in RULES])


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              stratum: Column | None = None, good: Column | None = None, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps.

    Texts are counted twice rather than shuffled: once to prove the cutoffs, once to apply them.
    """
    good = F.col("quality") == 1 if good is None else good
    counts = save(text_counts(docs, id_col, text_col, stratum), "quality-counts")
    cutoffs = save(learn_cutoffs(counts, labels, id_col, good, risk, error), "quality-cutoffs")
    return _judged(text_counts(docs, id_col, text_col, stratum, whole_rows=True), cutoffs).where("kept").select("row.*")


def smallest_holdout(risk: float = 0.02, error: float = 0.05, strata: int = 1) -> int:
    """Good labelled documents a stratum needs before any cutoff can be proven."""
    return ceil(log(error / (len(RULES) * strata)) / log1p(-risk / len(RULES)))
