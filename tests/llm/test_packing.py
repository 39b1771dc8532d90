"""Packed sequences: round trip of all tokens, no gaps, and few sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripflow.llm import packing


def test_ids_equal_the_library():
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    rnd = random.Random(4)
    parts = ["the", "it's", " ", "  ", "\n", "\n\n", "\t", "\xa0", "\x1c", "\x85", " ", "　", "Straße", "42",
             "!?", "<|endoftext|>", "😀👍🏽", "中文", "'", "'ll", "é"]
    texts = ["", " ", "  a", "a  ", " a b", *["".join(rnd.choices(parts, k=rnd.choice([2, 5, 60]))) for _ in range(4000)]]
    for text in texts:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packing.token_ids(text, path), packing.ID).tolist() == want, text


def test_new_words_go_to_the_library_together(monkeypatch):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer, sizes = packing._tokenizer(path), []

    class Counted:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(packing, "_tokenizer", lambda _: Counted())
    text = " ".join(f"newword{i}x{mark}" for i in range(1000) for mark in ("", ",", "!?"))
    found = np.frombuffer(packing.token_ids(text, path), packing.ID).tolist()
    assert found == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(sizes) < 10


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        packing.token_ids("a", f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def fewest(lengths, room):
    """Fewest sequences by trying every packing."""
    best = len(lengths)

    def place(i, filled):
        nonlocal best
        if len(filled) >= best:
            return
        if i == len(lengths):
            best = len(filled)
            return
        for j in range(len(filled)):
            if filled[j] + lengths[i] <= room:
                place(i + 1, filled[:j] + [filled[j] + lengths[i]] + filled[j + 1:])
        place(i + 1, filled + [lengths[i]])

    place(0, [])
    return best


def test_bound_never_exceeds_the_fewest_sequences():
    rnd, met = random.Random(2), 0
    for _ in range(300):
        lengths = [rnd.randint(1, rnd.choice([10, 20])) for _ in range(rnd.randint(1, 8))]
        want, bound = fewest(lengths, 20), packing.fewest_sequences(np.array(lengths), 20)
        assert bound <= want <= packing.best_fit(np.array(lengths), 20)[0].max() + 1
        met += bound == want
    assert met > 250


def test_sequences_hold_every_token_once(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer, rnd = Tokenizer.from_file(path), random.Random(9)
    text = lambda n: " ".join(rnd.choice(["one", "two", "<|endoftext|>", "drei\n", " ", "été"]) for _ in range(n))
    texts = [None, "", "x", "a" * 500, *[text(rnd.choice([1, 5, 20, 80, 700])) for _ in range(400)]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as length", "2 as ids")
    packed = packing.pack(packing.token_pieces(docs, path, 100), 100, pool_pieces=60)
    got = packed.collect()
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in rows}
    for r in got:
        assert np.frombuffer(r.ids, packing.ID).tolist() == want[r.doc_id][r.start:r.start + r.length]
        assert r.length == 100 or r.piece == 0
    whole = sorted((i or 0, s) for i, _ in rows for s in [0, *range((len(want[i]) - 1) % 100 + 1, len(want[i]), 100)])
    assert sorted((r.doc_id or 0, r.start) for r in got) == whole
    sequences = {r.sequence_id: np.frombuffer(r.ids, packing.ID).tolist() for r in packing.token_sequences(packed).collect()}
    for r in got:
        assert sequences[r.sequence_id][r.offset:r.offset + r.length] == np.frombuffer(r.ids, packing.ID).tolist()
    total = sum(r.length for r in got)
    assert sum(map(len, sequences.values())) == total and max(map(len, sequences.values())) <= 100
    assert len(sequences) <= 1.01 * total / 100


def test_pieces_that_leave_gaps_are_exchanged(spark):
    rnd = random.Random(1)
    lengths = [rnd.randint(20, 55) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long")
    got = packing.pack(pieces, 100, pool_pieces=100).collect()
    assert sorted((r.id, r.length) for r in got) == list(enumerate(lengths))
    filled = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 100
    alone = sum(packing.best_fit(np.array(lengths[i::30]), 100)[0].max() + 1 for i in range(30))
    assert len(filled) < alone


def test_odd_lengths_and_no_documents(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0
    for length in (0, 101, None):
        with pytest.raises(Exception, match="can't have this length"):
            packing.pack(spark.createDataFrame([(1, length)], "id long, length long"), 100)
