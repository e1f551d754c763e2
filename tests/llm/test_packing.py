"""Packing of documents into training sequences, on made-up texts."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from cardpanel.llm.packing import cut_documents, pack, sum_of_squares

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole_ids(text):
    return Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids + [1]


def test_pieces_are_the_tokenizers_ids(spark):
    rng = random.Random(3)
    words = ["The", "l'été", "don't", "a b", "3.14", "<|endoftext|>", "x" * 3000, "ΣΑΣ", "é", "́", "你好", "🙂", "\x85", "it's"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "\n", "\t\x0b", "\r\n ", "  "]) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += [None, "", "   ", "one two " * 90_000, "same", "same"]
    # Any character between two letters and on its own.
    texts += [" ".join(f"a{chr(c)}b {chr(c)}" for c in range(low, low + 64)) for low in [*range(0, 0x3100, 64), 0xFE00, 0x1F600]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    pieces = {}
    for r in cut_documents(docs, FILE, capacity=50).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    assert sorted(pieces) == list(range(len(texts)))
    for i, text in enumerate(texts):
        parts = sorted(pieces[i], key=lambda r: r.piece)
        ids = [np.frombuffer(r.ids, "<u4").tolist() for r in parts]
        assert sum(ids, []) == whole_ids(text)
        assert [r.length for r in parts] == list(map(len, ids)) and all(n == 50 for n in map(len, ids[:-1]))
        assert [r.start for r in parts] == [50 * k for k in range(len(parts))]


def check_places(rows, capacity):
    ends = {}
    for sequence, offset, size in sorted(rows):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + size
    assert all(end <= capacity for end in ends.values())
    return len(ends)


def test_sequences_are_full():
    rng = np.random.default_rng(4)
    sizes = np.minimum(rng.lognormal(6, 1, 5000).astype(int) + 1, 4096)
    bins, offsets = sum_of_squares(sizes, 4096)
    used = check_places(zip(bins.tolist(), offsets.tolist(), sizes.tolist()), 4096)
    assert used <= -(-sizes.sum() // 4096) + 1


def test_exact_fits_are_found():
    assert len(set(sum_of_squares(np.array([6, 5, 5, 4, 3, 7]), 10)[0].tolist())) == 3


def test_rows_travel_with_their_places(spark):
    rows = [(i, i % 9 + 1 if i % 50 else None, "x") for i in range(300)] + [(None, 3, None)] * 5
    packed = pack(spark.createDataFrame(rows, "id long, length int, bin string"), capacity=16).collect()
    assert sorted((r[:3] for r in packed), key=str) == sorted(rows, key=str)
    assert all((r.sequence_id is None) == (r.offset is None) == (r.length is None) for r in packed)
    used = check_places([(r.sequence_id, r.offset, r.length) for r in packed if r.length], 16)
    assert used <= -(-sum(r[1] or 0 for r in rows) // 16) + 1


def test_empty_table(spark):
    pieces = cut_documents(spark.createDataFrame([], "doc_id long, text string"), FILE)
    assert pack(pieces).collect() == []
