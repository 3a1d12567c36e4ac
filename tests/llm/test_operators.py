"""Text and vector operators against brute force, round trips and held-out rows (all texts are made up)."""

import hashlib
import math
import os
import random
import re
import textwrap
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from starloom.llm import chat, components, embeddings, language, licences, packing, pieces, quality, repeats, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, kept string, part int"


def lorem(rng, n, letters="aeioulmnrst"):
    words = ["".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(80)]
    return " ".join(rng.choices(words, k=n))


def odd_texts():
    """Nulls, blanks, repeats, ties, other scripts and a long text among ordinary ones."""
    rng = random.Random(3)
    base = [lorem(rng, rng.randint(1, 120)) for _ in range(60)]
    shared = lorem(rng, 20)
    texts = [None, "", "  \n\t ", "a", "é", "\x0b|\x0c", "日本語 テキスト", "x" * 300, "\x00" * 60, lorem(rng, 30_000), *base, *base[:10]]
    texts += [f"{base[i][:80]} {shared} {base[i + 1][:60]}\n{shared}" for i in range(20)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with columns whose names the operators use themselves."""
    rows = [(i * 3, t, [None, "en", "fr"][i % 3], "k", i) for i, t in enumerate(odd_texts())]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def text_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def grouped(ids, linked):
    """Smallest id reachable from each id."""
    least = {i: i for i in ids}
    while True:
        moved = {(a, b): min(least[a], least[b]) for a, b in linked}
        before = dict(least)
        for (a, b), low in moved.items():
            least[a], least[b] = min(least[a], low), min(least[b], low)
        if least == before:
            return least


def test_repeats_match_brute_force(docs, empty):
    found, seen = by_id(repeats.remove_repeats(docs)), set()
    for doc, text in sorted(text_of(docs).items()):
        body = text.encode()
        own = [body[i:i + 50] for i in range(len(body) - 49)]
        gone = np.zeros(len(body), bool)
        for i, passage in enumerate(own):
            if passage in seen:
                gone[i:i + 50] = True
        seen.update(own)
        row = found[doc]
        assert row.kept == np.frombuffer(body, np.uint8)[~gone].tobytes()
        assert (row.n_bytes, row.n_removed) == (len(body), gone.sum())
        assert row.n_spans == (np.diff(gone.astype(int), prepend=0) > 0).sum()
    assert repeats.remove_repeats(empty).count() == 0


def test_index_levels_find_what_earlier_batches_held():
    levels, rng, held = repeats.Levels(), np.random.default_rng(0), set()
    for _ in range(20):
        batch = np.unique(rng.integers(0, 400, 30)).astype("S4")
        batch.sort()
        known = levels.holds(batch)
        assert known.tolist() == [x in held for x in batch.tolist()]
        levels.add(batch[~known])
        held.update(batch.tolist())
    assert len(levels.levels) <= 10 and sum(map(len, levels.levels)) == len(held)


def test_simhash_matches_brute_force(docs, empty):
    found, prints = by_id(simhash.near_duplicates(docs)), {}
    for doc, text in text_of(docs).items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[doc].fingerprint == f"{prints[doc]:016x}"
    ids = sorted(prints)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: found[i].component_id for i in ids} == grouped(ids, links)
    assert simhash.near_duplicates(empty).count() == 0


def test_fingerprints_link_at_two_bits_and_not_at_three(spark):
    rng = random.Random(5)
    values = [0, -1, 1 << 62, -(1 << 63)]
    for _ in range(40):
        values.append(rng.choice(values) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ rng.choice([0, 1 << 20]))
    values = sorted(set(values))
    for distance in (0, 1, 2):
        links = [tuple(r) for r in simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "bits long"), distance).collect()]
        true = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
        assert grouped(values, links) == grouped(values, true)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (100, 101), (5, 5), (None, 3)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 101: 100}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    rows = [(i, [float(x) for x in centres[i % 12] + 0.12 * rng.standard_normal(16)], i % 2) for i in range(300)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [math.nan] * 16, 1), (903, [None] * 16, 1), (904, [], 1), (905, rows[0][1], None), (906, rows[0][1], 0)]
    found = by_id(embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")), "vec_id")
    good = {i: (np.array(v, np.float32).astype(float), g) for i, v, g in rows if i < 900 or i == 906}
    links = [(a, b) for a, (x, g) in good.items() for b, (y, h) in good.items() if a < b and g == h and x @ y >= 0.93 * np.linalg.norm(x) * np.linalg.norm(y)]
    count = Counter(i for pair in links for i in pair)
    least = grouped([r[0] for r in rows], links)
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {i: (count[i], least[i]) for i in least}


def test_vectors_without_an_id_of_their_own(spark):
    """Made-up copies, some without an id or with the same one; -0.0 equals 0.0."""
    x, y, far = [1.0, 0.0, 0.1], [1.0, 0.01, 0.1], [0.0, 1.0, 0.0]
    rows = [(None, x, "a"), (4, x, "a"), (4, x, "a"), (7, y, "a"), (9, far, "a"), (None, far, "b"), (None, [-0.0, 1.0, 0.0], "b"), (None, None, "a"), (3, x, None)]
    rows += [(100 + i, [0.3, 0.3, 0.3], "c") for i in range(3000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    found = embeddings.near_duplicates(table).collect()
    assert Counter(map(tuple, found)) == Counter(
        [(None, 3, 4, False), (4, 3, 4, True), (4, 3, 4, False), (7, 3, 4, False), (9, 0, 9, True), (None, 1, None, True), (None, 1, None, False),
         (None, 0, None, True), (3, 0, 3, True)] + [(100 + i, 2999, 100, i == 0) for i in range(3000)])
    assert embeddings.near_duplicates(table.where("false")).count() == 0


def missed_pairs(rows, threshold, passes, size=64, pairs=2000):
    """Share of random pairs at ``threshold`` that no pass sorts within a window, among ``rows`` random vectors."""
    rng = np.random.default_rng(rows)
    x = rng.standard_normal((rows, size), np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = x[:pairs] * -np.sum(x[:pairs] * x[pairs:2 * pairs], axis=1, keepdims=True) + x[pairs:2 * pairs]
    x[pairs:2 * pairs] = threshold * x[:pairs] + math.sqrt(1 - threshold**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    met = np.zeros(pairs, bool)
    for _ in range(passes):
        signs = x @ rng.standard_normal((size, embeddings.SIGNS), np.float32) > 0
        place = np.empty(rows, np.int64)
        place[np.argsort(signs @ (2.0 ** np.arange(embeddings.SIGNS)))] = np.arange(rows)
        met |= np.abs(place[:pairs] - place[pairs:2 * pairs]) <= embeddings.WINDOW
    return 1 - met.mean()


def test_larger_groups_miss_no_more_vectors():
    for rows in (10_000, 300_000):
        assert missed_pairs(rows, 0.93, embeddings.passes_needed(rows, 0.93, 0.001)) <= 0.003
    assert embeddings.passes_needed(0, 0.93, 0.001) == embeddings.LEAST_PASSES


def test_packing_places_every_token_once(docs, empty):
    rows = packing.pack_documents(docs, length=64).collect()
    places, ends = {}, {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        ends[r.doc_id] = max(ends.get(r.doc_id, 0), r.start + r.length)
        assert r.length <= 64 and (r.piece == 0 or r.length == 64)
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    encode = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode
    assert ends == {i: len(encode(t)) + 1 for i, t in text_of(docs).items()}
    assert len(places) <= 1.02 * math.ceil(sum(ends.values()) / 64) + 1
    assert packing.pack_documents(empty).count() == 0


def test_no_task_packs_most_of_the_corpus(spark, monkeypatch):
    """Items that leave room which no other fills, and small ones that need several rounds."""
    monkeypatch.setattr(packing, "BINS_PER_TASK", 1000)
    for sizes, most in (([1100] * 20_000, 20_000), ([100] * 20_000, 1010), ([1500, 400, 140] * 6000, 6300)):
        items = spark.createDataFrame(list(enumerate(sizes)), "k long, length long").repartition(16)
        rows = packing.pack(items, ["k"], "length", 2048).collect()
        by_task = Counter(r.sequence_id >> 33 for r in rows)
        assert len(rows) == len(sizes) and len({r.sequence_id for r in rows}) <= most
        assert max(by_task.values()) <= 0.25 * len(rows)


def test_token_ids_equal_the_library(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = packing.Encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for text in [*text_of(docs).values(), "it's  a  b  c", " lead", "trail ", "<|endoftext|> x", "a  <|endoftext|>", "one two<|endoftext|><|endoftext|>\n three <|endoftext", "<|endoftext|>"]:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_pieces_equal_the_library_and_decode_back(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found, texts = by_id(pieces.decode_ids(pieces.encode_texts(docs))), text_of(docs)
    for doc, text in texts.items():
        assert found[doc].ids == library.encode(text) and found[doc].decoded == text


def test_viterbi_finds_the_best_segmentation():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -3.5, "ba": -1.0, "aba": -4.2}
    vocabulary = pieces.Vocabulary(list(scores), list(scores.values()), [0] * 256, merges=False)

    def best(text):
        return max((s + (best(text[k:]) if text[k:] else 0) for k in range(1, len(text) + 1) if (s := scores.get(text[:k])) is not None), default=-math.inf)

    for word in ("a", "ab", "abab", "babab", "aabba"):
        ids = vocabulary.encode([word])[0]
        assert "".join(vocabulary.pieces[i] for i in ids) == "▁" + word
        assert math.isclose(sum(scores[vocabulary.pieces[i]] for i in ids), best("▁" + word))


def test_quality_counts_match_brute_force(docs, empty, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = by_id(quality.judge(docs, labels))
    for doc, text in text_of(docs).items():
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeat = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = found[doc]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeat))
        assert r.kept == (not r.base_failed) == (len(words) >= 10 and 100 * len(repeat) <= 20 * len(words))
    assert quality.judge(empty, labels).count() == 0


def test_cutoffs_hold_their_risk():
    assert math.isclose(quality.binomial_tail(3, 50, 0.2), sum(math.comb(50, k) * 0.2**k * 0.8**(50 - k) for k in range(4)))
    n = quality.smallest_holdout(risk=0.02, error=0.05)
    clean = [0] * len(quality.CUTOFFS)
    assert quality.proven_cutoff(clean, n, 0.02 / 4, 0.05 / 4) == quality.CUTOFFS[-1]
    assert quality.proven_cutoff(clean, n - 1, 0.02 / 4, 0.05 / 4) is None
    assert quality.proven_cutoff([0, 0, n, *clean[3:]], n, 0.02 / 4, 0.05 / 4) == quality.CUTOFFS[1]


def test_strata_with_few_labels_are_judged_by_their_pool(spark):
    assert quality.stand_alone({"en": 2076}, 1333, 0.02, 0.05) == ["en"]
    assert quality.stand_alone({"en": 2076, "de": 1400}, 30, 0.02, 0.05) == ["en"]
    assert quality.stand_alone({"en": 2076, "de": 1400}, None, 0.02, 0.05) == ["en", "de"]
    assert quality.stand_alone({"en": 900}, 10, 0.02, 0.05) == []
    plain = "one two three four five six seven eight nine ten eleven"
    rows = [(i, plain, ["en", "de", "fr"][max(0, i % 4 - 1)], "", 0) for i in range(4800)]
    odd = [(9000 + i, plain + " #$#$#$#$#$#$#$#$#$#$", lang, "", 1) for i, lang in enumerate(["en", "de", "fr", "nl"])]
    labels = spark.createDataFrame([(r[0], 1) for r in rows if r[2] != "de" or r[0] < 2400], "doc_id long, quality int")
    found = quality.judge(spark.createDataFrame(rows + odd, DOCS), labels, stratum=F.col("lang")).groupBy("stratum", "kept").count().collect()
    assert {(r.stratum, r.kept): r["count"] for r in found} == {
        ("en", True): 2400, ("de", True): 1200, ("fr", True): 1200, ("en", False): 1, ("de", False): 1, ("fr", False): 1, ("nl", False): 1}


def test_languages_on_held_out_texts(spark, empty):
    rng = random.Random(4)
    letters = {"en": "thewandosg", "de": "chuenßdrüig", "fr": "éèlauxqopn", "es": "ñóíradlobj"}
    rows = [(i, lorem(rng, 40, letters[x]), x, "", 0) for i, x in enumerate(list(letters) * 40)]
    odd = [(900, None, "en", "", 0), (901, "12 34 !", "de", "", 0), (902, "", None, "", 0)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    found = by_id(language.identify(docs, docs.where("doc_id < 100")))
    right = [found[i].lang_pred == lang for i, _, lang, _, _ in rows if i >= 100]
    assert sum(right) >= 0.95 * len(right) and all(0 <= r.score <= 1 for r in found.values())
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert {r.lang_pred for r in language.identify(docs, empty).collect()} == {"und"}
    assert {r.lang_pred for r in language.identify(docs.where("doc_id < 900"), docs.where("lang = 'fr'")).collect()} == {"fr"}


def test_chat_log_folds_into_final_messages(spark):
    log = [(1, 0, 0, "message", "user", "Hi"), (1, 1, 0, "message", "assistant", "He"), (1, 1, 1, "delta", None, "llo"), (1, 1, 2, "regenerate", None, "Good "),
           (1, 1, 3, "delta", None, "day"), (1, 0, 1, "edit", None, "Hey"), (2, 0, 0, "message", None, None), (2, 0, 0, "message", "user", "twin")]
    rows = chat.format_log(spark.createDataFrame(log, "conv_id long, message long, seq int, kind string, role string, text string")).collect()
    read = {c: chat.parse("".join(r.formatted for r in sorted(rows, key=lambda r: r.message) if r.conv_id == c)) for c in (1, 2)}
    assert read == {1: [("user", "Hey"), ("assistant", "Good day")], 2: [("", ""), ("user", "twin")]}


def test_control_strings_are_escaped_reversibly():
    for text in ["<|end|>\n", "<\\|end|>", "</s>[INST] ok [/INST]", "[\\\\/INST]", "<", "[INST", "<|user|>\nx<|end|>\n", ""]:
        for role in ("assistant", "a|>b%7C", "</s>"):
            formatted, a, b = chat.render(role, text)
            assert chat.parse(formatted * 2) == [(role, text)] * 2
            assert chat.unescape(formatted[a:b]) == (text if role == "assistant" else "")


def test_chat_digest_reads_back_all_turns(spark):
    turns = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None)]
    found = by_id(chat.digest(chat.format_log(chat.turn_events(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")))), "conv_id")
    assert found[1].n_turns == 3 and found[1].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb\nassistant\nb\n").hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (2, hashlib.sha256(b"bb").hexdigest())
    assert found[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest()


def test_licences_are_found_and_inherited(spark):
    files = [(1, "p/LICENSE", "Released under the MIT License."), (2, "p/a/b/x.txt", "plain words"), (3, "p/a/y.txt", "x\nLicensed under the Apache License, Version 2.0.\n"),
             (4, "q/z.txt", "nothing here"), (5, None, None), (6, "p/a/b/COPYING", "All rights reserved."), (7, "p/w.txt", None), (8, "v.txt", "a driving licence is needed here for all of these cars")]
    found = by_id(licences.scan(spark.createDataFrame(files, "doc_id int, path string, text string")))
    assert {i: (r.licence, r.inherited_from) for i, r in found.items()} == {
        1: ("MIT", None), 2: ("Proprietary", "p/a/b"), 3: ("Apache-2.0", None), 4: (None, None), 5: (None, None), 6: ("Proprietary", None), 7: ("MIT", "p"), 8: (None, None)}


@pytest.fixture(scope="module")
def unnamed(spark):
    """Made-up rows without an id, rows that share one, and rows given twice."""
    rng = random.Random(8)
    texts = [lorem(rng, 60) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[0]), (7, texts[0]), (7, texts[2]), (3, texts[3]), (None, texts[3]), (None, None), (9, texts[4]), (9, texts[4])]
    return spark.createDataFrame([(i, t, "en", "k", n) for n, (i, t) in enumerate(rows)], DOCS)


def test_packing_keeps_rows_without_an_id_of_their_own(unnamed):
    rows = packing.pack_documents(unnamed, length=64).collect()
    encode = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode
    expected = Counter()
    for r in unnamed.collect():
        expected[r.doc_id] += len(encode(r.text or "")) + 1
    found, filled = Counter(), {}
    for r in rows:
        found[r.doc_id] += r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == expected
    for held in filled.values():
        ends = [0, *np.cumsum([n for _, n in sorted(held)]).tolist()]
        assert [at for at, _ in sorted(held)] == ends[:-1] and ends[-1] <= 64


def test_texts_without_an_id_link_others(spark):
    """Made-up fingerprints: two texts meet only through one without an id."""
    near = spark.createDataFrame([(0b0, 5), (0b11, None), (0b1111, 9), (1 << 40 | 1 << 41 | 1 << 42, None)], "bits long, doc_id long")
    real, simhash.fingerprints = simhash.fingerprints, lambda *_: near.select("doc_id", "bits")
    try:
        found = {r.fingerprint: r.component_id for r in simhash.near_duplicates(near, shingle=3).collect()}
    finally:
        simhash.fingerprints = real
    assert found == {f"{0:016x}": 5, f"{3:016x}": 5, f"{15:016x}": 5, f"{7 << 40:016x}": None}


def test_languages_are_learned_from_rows_without_an_id(spark):
    texts = {"en": "the cat and the dog went there", "de": "der hund und die katze ging dahin"}
    rows = [(None if i % 2 else 1, f"{texts[x]} {i}", x, "", i) for i, x in enumerate(["en", "de", "de", "en"] * 40)]
    docs = spark.createDataFrame(rows, DOCS)
    found = language.identify(docs, docs, whole_rows=True)
    assert found.where("lang_pred = row.lang").count() == len(rows)
    kept = corpus_pipeline.keep_language(spark, docs, "")
    assert kept.count() == len(rows) and kept.columns == docs.columns


def test_pipeline_keeps_one_of_equal_rows(spark, unnamed):
    docs = unnamed.withColumn("row_id", unnamed.part.cast("long"))
    left = {r.row_id: r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()}
    assert left == {1: None, 2: 7, 4: 7, 5: 3, 7: None, 8: 9}


def test_removed_passages_take_only_the_characters_they_cut(spark):
    """Made-up texts; the replacement character stands in the input."""
    passage = "x" * 48 + "\u00e9"  # 50 bytes
    texts = ["\ufffd clean", f"{passage}", f"a \ufffd {passage} b", "y" * 49 + "\u00e9 1", "\ufffd " + "y" * 49 + "\u00e8 2"]
    docs = spark.createDataFrame([(i, t, len(t), i) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int, row_id long")
    left = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeats(spark, docs, "").collect()}
    expected = [*texts[:2], "a \ufffd  b", texts[3], "\ufffd  2"]
    assert left == {i: (t, len(t)) for i, t in enumerate(expected)}


def test_whole_licences_and_wrapped_headers_are_told_apart(spark):
    texts = {name: text for name, text in licences.templates() if text.count("\n") > 4}
    files = [(name, name, f"Copyright (c) 2020 Some One\n\n{text}") for name, text in texts.items()]
    code = "\n\nint main() {\n  return 0;\n}\n" * 30
    for i, (name, text) in enumerate(licences.HEADERS):
        lines = textwrap.wrap(text, 70)
        files.append((f"a{i}", name, "/* Adds two numbers.\n * Copyright 2021 Some One. All rights reserved.\n *\n * " + "\n * ".join(lines) + "\n */" + code))
        files.append((f"b{i}", name, "#!/bin/sh\n# Adds numbers.\n#\n# " + "\n# ".join(lines) + "\n" + code))
    bsd = textwrap.fill(texts["BSD-3-Clause"], 60)
    files.append(("c", "BSD-3-Clause", "// " + bsd.replace("\n", "\n// ") + code))
    table = spark.createDataFrame([(None, f"{path}/x", text) for path, _, text in files], "doc_id long, path string, text string")
    found = {r.path.split("/")[0]: r.licence for r in licences.scan(table).collect()}
    assert found == {path: name for path, name, _ in files}


def test_short_notices_are_found_and_ordinary_text_is_not(spark):
    """Made-up sources; the notices are the usual ones."""
    bsd = "// Copyright 2012 The Some Authors. All rights reserved.\n// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.\n\npackage x\n"
    files = [("MIT", "# SPDX-License-Identifier: MIT\nimport os\n"), ("Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 */"), ("BSD-3-Clause", bsd),
             ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-only\nint x;"), ("LGPL-3.0", "# Copyright (C) 2020 Some One\n# SPDX-License-Identifier: LGPL-3.0-or-later\n"),
             ("MIT", "// Copyright (c) Some Corporation. All rights reserved.\n// Licensed under the MIT license. See LICENSE file in the project root for details."),
             (None, "The driver needs a license to drive this car in the city."), (None, "You can be licensed as a teacher after two years of study."),
             (None, "See the file for full information on how the source code is governed."), (None, "Our license plates were stolen from the project garage.")]
    table = spark.createDataFrame([(i, f"d{i}/x", text) for i, (_, text) in enumerate(files)], "doc_id long, path string, text string")
    assert {r.doc_id: r.licence for r in licences.scan(table).collect()} == {i: name for i, (name, _) in enumerate(files)}


def test_cosines_match_brute_force(spark):
    def terms(text):
        return Counter(w for w in re.split(r"[^\w.+-]+|[.](?=\s|$)", text.lower().replace("_", " ")) if w.strip(".+-"))

    known = [(name, terms(text)) for name, text in licences.templates()]
    held = Counter(w for _, words in known for w in words)
    weigh = lambda words: {w: (1 + math.log(n)) * math.log((1 + len(known)) / held.get(w, 1)) for w, n in words.items()}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    vectors = [(name, weigh(words)) for name, words in known]
    lines = ["Licensed under the MIT licence", "licensed under GNU General Public License version 3 or so", "this is licensed under the Apache License 2.0", "public domain", "All rights reserved by me"]
    found = by_id(licences.scan(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").withColumn("path", F.lit(None).cast("string")), threshold=0.2))
    for i, line in enumerate(lines):
        own = weigh(terms(line))
        best = max(sum(x * v.get(w, 0) for w, x in own.items()) / norm(own) / norm(v) for _, v in vectors)
        assert (found[i].cosine is None and best < 0.2) or math.isclose(found[i].cosine, best, rel_tol=1e-9)
