"""Language identification in two steps: the language family first, then the language within it.

Both steps let linear support vector machines vote, one for each pair of
classes, on hashed letter groups of one to three bytes.  Closely related
languages are thus only ever told apart by machines trained on them alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.store import save, text_slices

# Families of common language codes; a code not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr bs sl mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tt",
    "indic": "hi bn ur mr gu pa ne si",
    "sinitic": "zh yue",
    "semitic": "ar he am mt",
    "austronesian": "id ms tl jv",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
FEATURES = 1 << 12
# Labelled texts per language that the machines learn from; those of the lowest id hashes are taken.
SAMPLE = 1500


def features(body: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Unit vectors of square-rooted counts of hashed byte groups, one row per text."""
    n = len(bounds) - 1
    text = np.repeat(np.arange(n, dtype=np.int64) * FEATURES, np.diff(bounds))
    code = body.astype(np.uint32)
    total = np.zeros(n * FEATURES)
    for size in (1, 2, 3):
        if len(code) < size:
            break
        group = np.zeros(len(code) - size + 1, np.uint32)
        for i in range(size):
            group = group * np.uint32(0x01000193) + code[i:len(code) - size + 1 + i]
        place = ((group + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(20)
        same = text[:len(group)] == text[size - 1:]
        total += np.bincount((text[:len(group)] + place)[same], minlength=n * FEATURES)
    rows = np.sqrt(total).reshape(n, FEATURES)
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights and, last, bias of a linear machine for labels -1 and 1 (squared hinge, accelerated gradient)."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead)) * y * weight
        new = ahead - 0.25 * (penalty * ahead - 2 * (slack @ x))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


def _clean(text_col: str) -> Column:
    return F.lower(F.col(text_col)).cast("binary").alias("_text")


def learn(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> tuple[list[str], dict[tuple[str, str], np.ndarray]]:
    """The languages learned, and machines by pair of classes: families, and languages within one family.

    At most SAMPLE texts per language take part, chosen by a hash of id and text, so a group
    of training rows and the machines (one small vector per pair) are bounded
    by the number of languages, whatever the corpus.
    """
    named = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    # A first cut by hash leaves about twice the sample per language before anything moves, so no task gathers more.
    lang = F.col(lang_col).cast("string")
    sizes = dict(named.groupBy(lang).count().collect())
    if not sizes:
        return [], {}
    texts = F.element_at(F.create_map(*[F.lit(x) for size in sizes.items() for x in size]), lang)
    place = F.xxhash64(id_col, text_col)
    drawn = (named.where((place / 2.0**64 + 0.5) * texts < 2 * SAMPLE + 100)
             .select(lang.alias("lang"), _clean(text_col), place.alias("place")))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    sample = save(drawn.withColumn("nth", nth).where(F.col("nth") <= SAMPLE).select("lang", "_text"), "language-sample")
    languages = sorted(r[0] for r in sample.select("lang").distinct().collect())
    family = {x: FAMILY_OF.get(x, x) for x in languages}
    pairs = [("family:" + a, "family:" + b, x, "family:" + family[x]) for a, b in combinations(sorted(set(family.values())), 2)
             for x in languages if family[x] in (a, b)]
    pairs += [(a, b, x, x) for a, b in combinations(languages, 2) if family[a] == family[b] for x in (a, b)]
    if not pairs:
        return languages, {}

    def fit(key: tuple, rows: pa.Table) -> pa.Table:
        x = np.vstack([features(body, bounds) for batch in rows.to_batches() for _, body, bounds in text_slices(batch, "_text")])
        y = np.where(np.array(rows.column("side").to_pylist()) == key[0].as_py(), -1, 1).astype(np.float32)
        return pa.table({"a": [key[0].as_py()], "b": [key[1].as_py()], "weights": [fit_machine(x, y).tobytes()]})

    tasks = labelled.sparkSession.createDataFrame(pairs, "a string, b string, lang string, side string")
    found = (sample.join(F.broadcast(tasks), "lang").select("a", "b", "side", "_text")
             .groupBy("a", "b").applyInArrow(fit, "a string, b string, weights binary").collect())
    return languages, {(r["a"], r["b"]): np.frombuffer(r["weights"], np.float32) for r in found}


def decide(x: np.ndarray, machines: dict[tuple[str, str], np.ndarray], classes: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the class with the most votes per row, and its narrowest win as a probability."""
    votes, narrow = np.zeros((len(x), len(classes))), np.ones((len(x), len(classes)))
    for (i, a), (j, b) in combinations(enumerate(classes), 2):
        w = machines[a, b]
        chance = 1 / (1 + np.exp(-4 * np.clip(x @ w[:-1] + w[-1], -20, 20)))  # of b
        votes[:, j] += (chance > 0.5) + 0.01 * chance
        votes[:, i] += (chance <= 0.5) + 0.01 * (1 - chance)
        narrow[:, j] = np.minimum(narrow[:, j], chance)
        narrow[:, i] = np.minimum(narrow[:, i], 1 - chance)
    best = votes.argmax(axis=1)
    return best, narrow[np.arange(len(x)), best]


def identify(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             whole_rows: bool = False) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) for every whole text of ``docs``.

    With ``whole_rows``, ``row`` holds all columns of ``docs``.

    Learns from the texts and non-null languages of ``labelled``; predictions
    see the text alone.  ``und`` with score 0 is given to null texts, texts
    without a letter, and all texts if nothing was labelled.  Ids may be
    null or repeated; every row is judged by itself.
    """
    languages, machines = learn(labelled, id_col, text_col, lang_col)
    members: dict[str, list[str]] = {}
    for x in languages:
        members.setdefault("family:" + FAMILY_OF.get(x, x), []).append(x)
    families = sorted(members)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = np.array(batch.column("_letters").to_pylist(), bool)
            for rows, body, bounds in text_slices(batch, "_text"):
                named, score = np.full(rows.stop - rows.start, "und", object), np.zeros(rows.stop - rows.start)
                if languages:
                    x = features(body, bounds)
                    family, sure = decide(x, machines, families)
                    for i, f in enumerate(families):
                        if len(own := np.flatnonzero(family == i)):
                            best, within = decide(x[own], machines, members[f])
                            named[own] = np.array(members[f], object)[best]
                            score[own] = np.minimum(sure[own], within)
                    named[~letters[rows]], score[~letters[rows]] = "und", 0
                given = batch.slice(rows.start, rows.stop - rows.start).drop_columns(["_text", "_letters"])
                yield pa.RecordBatch.from_arrays([*given.columns, pa.array(named, pa.string()), pa.array(score, pa.float64())],
                                                 [*given.schema.names, "lang_pred", "score"])

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_letters")
    row = [F.struct("*").alias("row")] if whole_rows else []
    source = docs.select(F.col(id_col), *row, _clean(text_col), has_letter)
    return source.mapInArrow(run, source.drop("_text", "_letters").schema.add("lang_pred", "string").add("score", "double"))
