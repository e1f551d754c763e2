"""Training sequences of a fixed length, filled with whole documents.

Documents are cut to token ids, only those longer than a sequence into several
pieces, and the pieces are packed by sums of squares: the longest first, each goes
where the squared numbers of open sequences with the same room left add up to the
least. That closes sequences exactly where it can and keeps all sizes of gaps in stock.
A new sequence is opened only if no open one has room.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cardpanel.llm import words as W
from cardpanel.llm.byte_pairs import byte_letters, gather
from cardpanel.llm.rows import beside_id
from cardpanel.session import materialize

CAPACITY = 4096
#: Token that ends each document.
END = 1
#: Rows that one task packs, about. Every task leaves at most a few sequences with room.
GROUP_ROWS = 16_384
#: Distinct words a worker remembers before it starts afresh.
CACHED_WORDS = 500_000


#: Latin letters that no normal form changes, and marks that are pieces of their own beside ASCII letters and digits.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", ".,;:!?"
SIMPLE_WORD = re.compile(f"[{LETTERS}]+")
IS_MARK, IS_PLAIN = W.byte_set(MARKS.encode()), W.ALPHANUMERIC & (np.arange(256) < 128)


class WordTokens:
    """Token ids by a stored tokenizer whose tokens never cross white space; each distinct word is encoded once.

    If the tokenizer lower-cases Latin words and parts them from marks, as is asked of it once, marks
    are cut off here and such words go straight to its model, without its slow search for pieces.
    """

    def __init__(self, stored: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks share the cores already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(stored)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._as_letters = {b: letter for letter, b in byte_letters().items()}
        letters = "".join(c for c in map(chr, range(0x41, 0x100)) if SIMPLE_WORD.fullmatch(c))
        self._simple = (self._pieces(f"{letters}{MARKS}a") == [self._spelled(letters.lower()), MARKS, "a"]
                        and not any(set(MARKS) & set(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()))
        self._forget()

    def _pieces(self, text: str) -> list[str]:
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _spelled(self, word: str) -> str:
        """The word as byte-level vocabularies spell it."""
        return word if word.isascii() else word.encode().decode("latin-1").translate(self._as_letters)

    def _forget(self) -> None:
        self._known, self._place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        simple = [self._simple and SIMPLE_WORD.fullmatch(word) is not None for word in words]
        others = iter(self._tokenizer.encode_batch_fast([w for w, s in zip(words, simple) if not s], add_special_tokens=False))
        tokenize = self._model.tokenize
        return [[token.id for token in tokenize(self._spelled(word.lower()))] if s else next(others).ids
                for word, s in zip(words, simple)]

    def encode(self, run: W.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some texts, one after the other, and how many each has."""
        cuts = run.offsets
        if self._simple:
            mark, plain = IS_MARK[run.data], IS_PLAIN[run.data]
            cuts = np.union1d(cuts, np.flatnonzero(mark[1:] & plain[:-1] | mark[:-1] & plain[1:]) + 1)
        found = W.words(W.Texts(run.first, run.data, cuts), W.SPACED)
        hashes, first, word = np.unique(found.hash, return_index=True, return_inverse=True)
        if len(self._known) > CACHED_WORDS:
            self._forget()
        spot = np.searchsorted(self._known, hashes)
        new = np.flatnonzero(np.r_[self._known, np.uint64(0)][spot] != hashes)
        if len(new):
            raw, at = run.data.tobytes(), first[new]
            spans = zip(found.starts[at].tolist(), found.ends[at].tolist())
            ids = self._encode_words([raw[a:b].decode("utf-8") for a, b in spans])
            self._place = np.insert(self._place, spot[new], len(self._ends) - 1 + np.arange(len(new)))
            self._known = np.insert(self._known, spot[new], hashes[new])
            self._ids = np.r_[self._ids, np.fromiter(chain.from_iterable(ids), np.uint32)]
            self._ends = np.r_[self._ends, self._ends[-1] + np.cumsum([len(i) for i in ids])]
            spot = np.searchsorted(self._known, hashes)
        place = self._place[spot][word]
        low, sizes = self._ends[place], self._ends[place + 1] - self._ends[place]
        ends = np.searchsorted(found.starts, run.offsets)
        return self._ids[gather(low, sizes)], W.sums(sizes, ends)


def cut_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length and ids (unsigned 32-bit little-endian numbers) of each piece of each document.

    A document is the ids of its whole text and `END`; a null or empty text is `END` alone.
    Only documents of more than `capacity` ids have several pieces, all full but the last;
    `start` counts the document's ids before a piece. Repeated rows and rows without an id
    are documents like others, other columns are ignored, and an empty table has no pieces.
    `tokenizer` is a file of the tokenizers library; by default word_bpe_49k.json in TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        stored = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(stored.value)
        for batch in batches:
            for run in W.texts(batch["text"]):
                ids, counts = tokens.encode(run)
                ids = np.insert(ids, np.cumsum(counts), END).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // capacity)
                document = np.repeat(np.arange(len(run)), pieces)
                piece = gather(np.zeros(len(run), np.int64), pieces)
                length = np.minimum(counts[document] - piece * capacity, capacity)
                bounds = np.r_[0, 4 * np.cumsum(length)].astype(np.int64)
                data = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(run.first + document)), "piece": piece.astype(np.int32),
                    "start": piece * capacity, "length": length, "ids": data.cast(pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(
        cut, beside_id(documents, "piece int, start long, length long, ids binary"))


def sum_of_squares(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each size and its place there; bins are numbered from 0 and filled without gaps.

    A size of `capacity` or more fills a bin of its own.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    count, made = np.zeros(capacity + 1, np.int64), 0  # open bins by the room that they have left
    open_bins = defaultdict(list)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = min(int(sizes[i]), capacity)
        fits = np.flatnonzero(count[size:])  # what would be left in the bins with room for it
        if len(fits):
            # Change of the sum of squares when a bin moves from one room to another; full bins don't count.
            change = 2 * (count[fits] * (fits > 0) - count[fits + size]) + (fits > 0)
            left = int(fits[change.argmin()])
            chosen = open_bins[left + size].pop()
            count[left + size] -= 1
        else:
            left, chosen, made = capacity - size, made, made + 1
        if left:
            open_bins[left].append(chosen)
            count[left] += 1
        bins[i], offsets[i] = chosen, capacity - left - size
    return bins, offsets


def pack(rows: DataFrame, size: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """`rows` with the sequence that each goes to and its offset there; `size` is the room that a row takes.

    Rows are dealt evenly to tasks of about `GROUP_ROWS` and packed there, whatever their
    keys. They are written first, so neither counting nor a lost executor repeats the work that
    made them. Rows whose size is null or under 1 take no room and get null in both columns;
    one larger than a sequence gets a sequence to itself.
    """
    rows = materialize(rows, "packed-rows")
    groups = max(1, -(-rows.count() // GROUP_ROWS))
    columns = StructType([*rows.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        sizes = np.concatenate([b[size].cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False) for b in batches])
        real = sizes > 0
        bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        bins[real], offsets[real] = sum_of_squares(sizes[real], capacity)
        bins += TaskContext.get().partitionId() << 32
        at = 0
        for batch in batches:
            part = slice(at, at := at + len(batch))
            added = [pa.array(column[part], mask=~real[part]) for column in (bins, offsets)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=columns.names)

    return rows.repartition(groups).mapInArrow(place, columns)
