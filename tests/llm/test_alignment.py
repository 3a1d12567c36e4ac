"""Alignment of two tokenizers against the libraries and brute force (all texts are made up)."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm import alignment


@pytest.fixture(scope="module")
def libraries():
    """Bytes and ids of every token, straight from the libraries, for a text with a space before it."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that byte-level tokens show as themselves
    shown = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}

    def cut(text):
        own = a.encode(" " + text, add_special_tokens=False).ids
        other = b.encode(text)
        return ([(i, bytes(shown[c] for c in a.id_to_token(i))) for i in own],
                [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in other])

    return cut


def brute(text, cut):
    """Groups and links of one text by comparing all tokens."""
    a, b = cut(text) if text else ([], [])
    if not text or b"".join(x for _, x in a) != (" " + text).encode() or b"".join(x for _, x in b) != (" " + text).encode():
        return [], Counter()
    spans = []
    for tokens in (a, b):
        at = 0
        spans.append([])
        for i, x in tokens:
            spans[-1].append((at, at + len(x), i))
            at += len(x)
    ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = [tuple([i for s, e, i in side if lo <= s < hi] for side in spans) for lo, hi in zip([0, *ends], ends)]
    return groups, Counter((i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e)


TEXTS = [None, "", " ", "a", "  two  spaces ", "tabs\t and\n lines \n\n x", "line\nbreak.\r\nMore", "▁ lower block", "x▁y", "\x00\x01", "日本語 テキスト 👍🏽 é", "<|endoftext|> </s> <unk> <0x41>",
         "unbelievably internationalisation", "it's we'll 12345 67", "  \x85 \xa0 　x", "y" * 3000, "ñ ﬁ ½"]


def test_groups_and_links_match_brute_force(spark, libraries):
    rng = random.Random(1)
    texts = TEXTS + [" ".join("".join(rng.choices("abcdeinorst", k=rng.randint(1, 12))) for _ in range(rng.randint(1, 60))) for _ in range(80)]
    rows = [(None if n % 9 == 0 else n // 2, text, n, "clash") for n, text in enumerate(texts + texts[20:30])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_best int, groups string").repartition(3)
    expected, documents = [], Counter()
    for doc, text, _, _ in rows:
        groups, links = brute(text, libraries)
        documents.update(links.keys())
        expected.append((doc, groups, links))
    most = {a: max(n for (i, _), n in documents.items() if i == a) for a, _ in documents}
    found = alignment.align(docs).collect()
    as_read = [(r.doc_id, [(g.a, g.b) for g in r.groups], sorted(zip(*r.links))) for r in found]
    assert sorted(map(str, as_read)) == sorted(str((d, g, sorted((*p, n) for p, n in c.items()))) for d, g, c in expected)
    assert all((r.n_a, r.n_b, r.n_groups) == (sum(len(g.a) for g in r.groups), sum(len(g.b) for g in r.groups), len(r.groups)) for r in found)
    written = [(r.doc_id, r.groups) for r in alignment.align(docs, written=True).collect()]
    assert sorted(map(str, written)) == sorted(str((d, ";".join("|".join(",".join(map(str, ids)) for ids in sides) for sides in g))) for d, g, _ in expected)
    weighed = alignment.weigh(alignment.align(docs)).collect()
    totals = [(d, g, sum(c.values()), sum(n for p, n in c.items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in c.items())) for d, g, c in expected]
    assert sorted(map(str, totals)) == sorted(str((r.doc_id, [(g.a, g.b) for g in r.groups], r.n_links, r.n_best, r.count_sum)) for r in weighed)


def test_batches_of_any_size_count_alike(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"some words {i % 7} here and there{'s' * (i % 3)}") for i in range(300)], "doc_id long, text string")
    whole = sorted(map(str, alignment.weigh(alignment.align(docs)).collect()))
    monkeypatch.setattr(alignment, "BATCH_LINKS", 50)
    monkeypatch.setattr(alignment, "SLICE_CHARS", 40)
    assert sorted(map(str, alignment.weigh(alignment.align(docs)).collect())) == whole


def test_stored_rows_hold_one_document_at_most(spark):
    """However many documents a batch has, no row grows with it."""
    docs = spark.createDataFrame([(i, f"some words {i % 7} here and there") for i in range(300)], "_key long, text string").coalesce(1)
    aligned = alignment.align(docs, "_key")
    most = aligned.agg(F.max(F.size("links.a"))).first()[0]
    gathered, asked, _ = alignment.count_links(aligned)
    assert gathered.count() == 300 and gathered.agg(F.max(F.size("places"))).first()[0] == most
    assert asked.count() == asked.select("a", "b").distinct().count() > most


def test_empty_table(spark):
    assert alignment.weigh(alignment.align(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
