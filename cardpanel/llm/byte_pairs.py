"""Byte-pair encoding of whole texts and its reverse.

Texts are cut into pieces (words with their leading space, numbers, punctuation,
white space); each distinct piece is encoded once and its tokens are reused. New
pieces are encoded by guess and check: the longest vocabulary entries from the left
are proposed, every pair of neighbours is checked for whether merging could have
crossed the border between them, all pairs at once, and only pieces with a bad pair
go through the merges one by one.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardpanel.llm import words as W
from cardpanel.llm.rows import beside_id

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 0
#: Unicode's white space.
SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: English endings that are pieces of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Distinct pieces a worker remembers before it starts afresh.
CACHED_PIECES = 1_000_000
#: Bytes up to which failed pieces are merged many at a time.
SHORT = 40
NEVER = np.iinfo(np.int64).max


@functools.cache
def _character_kinds() -> np.ndarray:
    major = {"L": LETTER, "N": NUMBER}
    kinds = np.array([major.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    kinds[SPACES] = SPACE
    return kinds


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file: itself where it is
    visible, else the next one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def piece_starts(points: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Where pieces start among code points; `cuts` are the starts of texts, which no piece crosses."""
    n = len(points)
    kinds = _character_kinds()[points]
    cut = np.zeros(n + 1, bool)
    cut[cuts] = True
    cut[n] = True
    run = cut[:n].copy()
    run[1:] |= kinds[1:] != kinds[:-1]
    is_start = run.copy()
    # The last white space before a word goes with the word if it is a plain space, else it stands alone.
    last = np.flatnonzero((kinds[:-1] == SPACE) & run[1:] & ~cut[1:n])
    is_start[last] = True
    is_start[last[points[last] == 0x20] + 1] = False
    # An apostrophe alone, without a space before it, takes a known ending from the letters after it.
    quote = np.flatnonzero(is_start[:-1] & (points[:-1] == 0x27) & (kinds[1:] == LETTER) & ~cut[1:n])
    for ending in ENDINGS:
        to = quote + 1 + len(ending)
        fits = to <= n
        for k, letter in enumerate(ending):
            at = np.minimum(quote + 1 + k, n - 1)
            fits &= (points[at] == ord(letter)) & ~cut[at]
        is_start[quote[fits] + 1] = False
        is_start[to[fits & (to < n)]] = True
        quote = quote[~fits]
    return np.flatnonzero(is_start)


class BytePairCodec:
    """Vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters, vocabulary = byte_letters(), stored["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        special = {t["content"].encode(): t["id"] for t in stored["added_tokens"]}
        size = max([*vocabulary.values(), *special.values()]) + 1
        self.bytes = [b""] * size
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(map(letters.__getitem__, token)) if set(token) <= letters.keys() else token.encode()
        for token, i in special.items():
            self.bytes[i] = token
        self.special = special
        self._special_pattern = re.compile(b"|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.single = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.single[b] = vocabulary[letter]
        # For each token: its two halves and the rank of the merge that makes it (-1: a single byte).
        self.size, self.left, self.right, self.rank = size, np.full(size, -1), np.full(size, -1), np.full(size, -1)
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], np.int64)
        self.made = pairs[:, 2]
        self.merged = {(a, b): (rank, c) for rank, (a, b, c) in enumerate(pairs.tolist())}
        first = np.unique(pairs[:, 2], return_index=True)[1]
        self.left[pairs[first, 2]], self.right[pairs[first, 2]], self.rank[pairs[first, 2]] = pairs[first, 0], pairs[first, 1], first
        keys = pairs[:, 0] * size + pairs[:, 1]
        self._pair_rank = np.argsort(keys)
        self._pair_keys = keys[self._pair_rank]
        made = np.flatnonzero(self.rank >= 0)
        sound = np.r_[self.single, made[self.compatible(self.left[made], self.right[made], self.rank[made])]]
        self._token_data = np.frombuffer(b"".join(self.bytes), np.uint8)
        self._token_ends = np.cumsum([len(b) for b in self.bytes])
        self._token_sizes = np.diff(np.r_[0, self._token_ends])
        hashes = W.SpanHasher(self._token_data)(self._token_ends[sound] - self._token_sizes[sound], self._token_ends[sound])
        self._proposals = W.HashIndex(hashes)
        self._proposed = sound[np.unique(hashes, return_index=True)[1]]
        self._lengths = sorted(set(self._token_sizes[sound].tolist()))
        self._forget()

    def _forget(self) -> None:
        """Start with no known pieces: their hashes in order, each one's place among the token lists."""
        self._known, self._place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens a and b can stand side by side.

        They can't if some part at a's right edge and some part at b's left edge merge
        with each other before both have merged with their own neighbours. `before`
        looks at merges under a rank only.
        """
        fine = np.ones(len(a), bool)
        before = np.full(len(a), NEVER) if before is None else before
        at, x, x_until = np.arange(len(a)), a, before
        while len(at):
            inner, y, y_until = np.arange(len(at)), b[at], before[at]
            while len(inner):
                rank = self._pair_ranks(x[inner], y)
                # Of equal merges the leftmost comes first.
                clash = (rank < x_until[inner]) & ((rank < y_until) | (rank == y_until) & (y != b[at[inner]]))
                fine[at[inner[clash]]] = False
                more = (self.rank[y] >= 0) & ~clash
                inner, y_until, y = inner[more], self.rank[y[more]], self.left[y[more]]
            more = (self.rank[x] >= 0) & fine[at]
            at, x_until, x = at[more], self.rank[x[more]], self.right[x[more]]
        return fine

    def _pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        place = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where((self._pair_keys[place] == keys) & (b >= 0), self._pair_rank[place], NEVER)

    def _propose(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces, the longest sound one at each step from the left, and their pieces."""
        sizes = np.diff(np.r_[0, ends])
        hasher, room = W.SpanHasher(data), np.repeat(ends, sizes) - np.arange(len(data))
        longest, token = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        at = np.arange(len(data))
        for length in self._lengths:
            at = at[room[at] >= length]
            if not len(at):
                break
            hit, place = self._proposals.find(hasher(at, at + length))
            longest[at[hit]], token[at[hit]] = length, self._proposed[place]
        piece, at, found = np.arange(len(ends)), ends - sizes, []
        while len(at):
            found.append((piece, token[at]))
            at = at + longest[at]
            left = at < ends[piece]
            piece, at = piece[left], at[left]
        piece, token = map(np.concatenate, zip(*found))
        order = np.argsort(piece, kind="stable")
        return token[order], piece[order]

    def _merge_short(self, pieces: list[bytes]) -> list[list[int]]:
        """All merges of many short pieces: in each round, every piece's next one."""
        sizes = np.array([len(p) for p in pieces])
        width = sizes.max()
        tokens = np.full((len(pieces), width + 1), -1)
        tokens[np.arange(width + 1) < sizes[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self._pair_ranks(tokens[:, :-1], tokens[:, 1:])
        active, columns = np.arange(len(pieces)), np.arange(width + 1)
        while True:
            at = ranks[active].argmin(1)
            rank = ranks[active, at]
            active, at, rank = (x[rank < NEVER] for x in (active, at, rank))
            if not len(active):
                return [row[row >= 0].tolist() for row in tokens]
            tokens[active, at] = self.made[rank]
            moved = np.minimum(columns + (columns > at[:, None]), width)
            tokens[active] = np.take_along_axis(tokens[active], moved, 1)
            ranks[active] = np.take_along_axis(ranks[active], np.minimum(moved[:, :-1], width - 1), 1)
            ranks[active, at] = self._pair_ranks(tokens[active, at], tokens[active, at + 1])
            before = at > 0
            row, at = active[before], at[before]
            ranks[row, at - 1] = self._pair_ranks(tokens[row, at - 1], tokens[row, at])

    def _merge(self, piece: bytes) -> list[int]:
        """All merges in order of rank, of equal ones the leftmost first."""
        tokens = self.single[list(piece)].tolist()
        n = len(tokens)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = []

        def look(i: int) -> None:
            if i >= 0 and after[i] < n:
                found = self.merged.get((tokens[i], tokens[after[i]]))
                if found:
                    heapq.heappush(waiting, (found[0], i, found[1], tokens[i], tokens[after[i]]))

        for i in range(n):
            look(i)
        while waiting:
            _, i, made, a, b = heapq.heappop(waiting)
            j = after[i]
            if tokens[i] != a or j >= n or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = made, None, after[j]
            if after[i] < n:
                before[after[i]] = i
            look(before[i])
            look(i)
        return [t for t in tokens if t is not None]

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece; no piece is empty."""
        tokens, owner = self._propose(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([len(p) for p in pieces]))
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, place = np.unique(tokens[inside] * self.size + tokens[inside + 1], return_inverse=True)
        fine = self.compatible(pairs // self.size, pairs % self.size)
        ends = np.searchsorted(owner, np.arange(len(pieces) + 1)).tolist()
        tokens = tokens.tolist()
        found = [tokens[a:b] for a, b in zip(ends, ends[1:])]
        failed = np.unique(owner[inside[~fine[place]]]).tolist()
        for low, high in ((0, 8), (8, 16), (16, SHORT)):
            some = [i for i in failed if low < len(pieces[i]) <= high]
            if some:
                for i, exact in zip(some, self._merge_short([pieces[i] for i in some])):
                    found[i] = exact
        for i in failed:
            if len(pieces[i]) > SHORT:
                found[i] = self._merge(pieces[i])
        return found

    def _encode_run(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of consecutive texts and how many each has."""
        raw = data.tobytes()
        points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        if not len(points):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        at = np.r_[0, np.cumsum(1 + (points >= 0x80) + (points >= 0x800).astype(np.int64) + (points >= 0x10000))]
        special = [(m.start(), m.end()) for m in self._special_pattern.finditer(raw)] if self._special_pattern else []
        special = [(a, b) for a, b in special if np.searchsorted(offsets, a, "right") == np.searchsorted(offsets, b, "left")]
        bounds = np.unique(np.r_[offsets[:-1], np.array(special, np.int64).ravel()])
        starts = at[piece_starts(points, np.searchsorted(at, bounds[bounds < len(raw)]))]
        if special:
            inside = np.zeros(len(starts), bool)
            for a, b in special:
                inside |= (starts > a) & (starts < b)
            starts = starts[~inside]
        ends = np.r_[starts[1:], len(raw)]
        hashes, first, place = np.unique(W.SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > CACHED_PIECES:
            self._forget()
        spot = np.searchsorted(self._known, hashes)
        new = np.flatnonzero(np.r_[self._known, np.uint64(0)][spot] != hashes)
        if len(new):
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            pieces = [raw[a:b] for a, b in spans]
            tokens = [[self.special[p]] if p in self.special else t for p, t in zip(pieces, self.encode_pieces(pieces))]
            self._place = np.insert(self._place, spot[new], len(self._ends) - 1 + np.arange(len(new)))
            self._known = np.insert(self._known, spot[new], hashes[new])
            self._ids = np.r_[self._ids, np.array([i for t in tokens for i in t], np.uint32)]
            self._ends = np.r_[self._ends, self._ends[-1] + np.cumsum([len(t) for t in tokens])]
            spot = np.searchsorted(self._known, hashes)
        piece = self._place[spot][place]
        low, sizes = self._ends[piece], self._ends[piece + 1] - self._ends[piece]
        ids = self._ids[gather(low, sizes)]
        return ids, W.sums(sizes, np.searchsorted(starts, offsets))

    def encode(self, run: W.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of some texts, one after the other, and how many each has."""
        if len(run) > 1 or len(run.data) <= 2 * W.BLOCK_BYTES:
            return self._encode_run(run.data, run.offsets)
        # A long text is cut before a single space between two letters, where a piece always starts.
        raw, at, ids = run.data.tobytes(), 0, []
        while at < len(raw):
            cut = re.compile(b"[A-Za-z](?= [A-Za-z])").search(raw, at + W.BLOCK_BYTES)
            to = cut.end() if cut else len(raw)
            ids.append(self._encode_run(run.data[at:to], np.array([0, to - at]))[0])
            at = to
        return np.concatenate(ids), np.array([sum(map(len, ids))])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        parts = (ids[i:i + W.BLOCK_BYTES // 4] for i in range(0, len(ids), W.BLOCK_BYTES // 4))
        return b"".join(self._token_data[gather(self._token_ends[p] - self._token_sizes[p], self._token_sizes[p])].tobytes() for p in parts)


def gather(low: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers low, low + 1, ... of each range, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(low - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def encode_documents(documents: DataFrame, tokenizer: str | None = None, decoded: bool = False) -> DataFrame:
    """doc_id, n_tokens and ids (unsigned 32-bit little-endian numbers) per row of `documents`.

    `tokenizer` is a byte-level BPE file; by default byte_bpe_50k.json in TOKENIZER_DIR.
    Names of special tokens in a text become these tokens. With `decoded` the ids are
    turned back to text, in a column of that name. Null and empty texts have no tokens.
    """
    spark = documents.sparkSession
    codec = spark.sparkContext.broadcast(BytePairCodec(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = codec.value
        for batch in batches:
            # Rows go back in small batches: ids take about as much memory as the texts.
            for run in W.texts(batch["text"]):
                ids, counts = pairs.encode(run)
                raw = ids.astype("<u4").tobytes()
                ends = np.cumsum(counts)
                columns = {"doc_id": batch["doc_id"].slice(run.first, len(run)), "n_tokens": counts,
                           "ids": pa.array([raw[4 * (b - n):4 * b] for b, n in zip(ends.tolist(), counts.tolist())], pa.binary())}
                if decoded:
                    text = pairs.decode(ids)
                    sizes = pairs._token_sizes[ids]
                    to = np.r_[0, np.cumsum(sizes)][np.r_[0, ends]].tolist()
                    columns["decoded"] = pa.array([text[a:b].decode("utf-8", "replace") for a, b in zip(to, to[1:])], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    columns = "n_tokens long, ids binary" + ", decoded string" * decoded
    return documents.select("doc_id", "text").mapInArrow(encode, beside_id(documents, columns))
