"""Find passages of benchmark items in training documents by winnowing.

A window is `WINDOW` consecutive words of an item (all its words if it has fewer).
Among the k-grams inside a window the smallest hash is its fingerprint, so a window
that stands in a document and in an item has the same fingerprint in both. The
documents' fingerprints are joined with the items', and only where they meet is
the whole window compared; overlapping hits grow into spans. No shared window is
missed, however long the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardpanel.llm import words as W
from cardpanel.llm.rows import beside_id
from cardpanel.session import materialize

WINDOW = 13
GRAM = 8
#: Bytes of item text whose index is sent to the executors at once; a larger
#: benchmark takes several passes.
INDEX_BYTES = 16 << 20


def _fingerprints(found: W.Words) -> np.ndarray:
    """The smallest k-gram hash of each window, by its first word."""
    grams, _ = W.windows(found, GRAM)
    n = len(found.hash) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    smallest = grams[:n].copy()
    for k in range(1, WINDOW - GRAM + 1):
        np.minimum(smallest, grams[k:k + n], out=smallest)
    return smallest


def _window_hashes(found: W.Words, at: np.ndarray, size: int) -> np.ndarray:
    h = np.full(len(at), size, np.uint64)
    for k in range(size):
        h = W.mix(h + found.hash[at + k])
    return h


class ItemIndex:
    """Windows of a block of items: their hashes, fingerprints and items."""

    def __init__(self, ids: list[str], item_texts: list[str]):
        self.ids = np.array(ids, object)
        hashes, items, prints, self.lengths = [], [], [], set()
        for run in W.texts(pa.array(item_texts, pa.large_string())):
            found = W.words(run, W.ALPHANUMERIC, fold=True)
            counts = found.counts()
            smallest = _fingerprints(found)
            for size in set(np.minimum(counts, WINDOW).tolist()) - {0}:
                last = found.offsets[1:][found.text] - size
                whole = np.minimum(counts, WINDOW)[found.text] == size
                at = np.flatnonzero(whole & (np.arange(len(found.hash)) <= last))
                hashes.append(_window_hashes(found, at, size))
                items.append(found.text[at] + run.first)
                if size == WINDOW:
                    prints.append(smallest[at])
                else:
                    self.lengths.add(size)
        empty = [np.zeros(0, np.uint64)]
        hashes, items = np.concatenate(hashes + empty), np.concatenate(items + [np.zeros(0, np.int64)])
        order = np.argsort(hashes, kind="stable")
        self.windows, self.items = hashes[order], items[order]
        self.known = W.HashIndex(hashes)
        self.prints = W.HashIndex(np.concatenate(prints + empty))

    def hits(self, found: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and item of every window that stands in the texts."""
        starts, sizes, items = [], [], []
        candidates = [(size, np.arange(len(found.hash) - size + 1)) for size in sorted(self.lengths)]
        candidates.append((WINDOW, self.prints.find(_fingerprints(found))[0]))
        for size, at in candidates:
            if not len(at):
                continue
            at = at[found.text[at] == found.text[at + size - 1]]
            hashes = _window_hashes(found, at, size)
            place, _ = self.known.find(hashes)
            at, hashes = at[place], hashes[place]
            low, high = (np.searchsorted(self.windows, hashes, side) for side in ("left", "right"))
            n = high - low
            starts.append(np.repeat(at, n))
            sizes.append(np.full(n.sum(), size))
            items.append(self.items[np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())] if len(n) else n)
        none = np.zeros(0, np.int64)
        return tuple(np.concatenate(x + [none]).astype(np.int64) for x in (starts, sizes, items))


def _item_blocks(benchmark: DataFrame) -> Iterator[tuple[list[str], list[str]]]:
    """The items in blocks of at most INDEX_BYTES of text, or of one longer item."""
    ids, item_texts, size = [], [], 0
    for row in benchmark.selectExpr("cast(item_id as string) item_id", "text").dropna().toLocalIterator():
        if ids and size + len(row.text) > INDEX_BYTES:
            yield ids, item_texts
            ids, item_texts, size = [], [], 0
        ids.append(row.item_id)
        item_texts.append(row.text)
        size += len(row.text)
    yield ids, item_texts


def _search(documents: DataFrame, index, last: bool) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in batches:
            n_words, n_hit, spans, ids = [], [], [], []
            for run in W.texts(batch["text"]):
                found = W.words(run, W.ALPHANUMERIC, fold=True)
                start, size, item = items.hits(found)
                edges = np.zeros(len(found.hash) + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + size, -1)
                named = [set() for _ in range(len(run))]
                for text, i in set(zip(found.text[start].tolist(), item.tolist())):
                    named[text].add(items.ids[i])
                for text in range(len(run)):
                    row, first = run.first + text, found.offsets[text]
                    for a, b in (x.values() for x in batch["spans"][row].as_py() or ()):
                        edges[first + a] += 1
                        edges[first + b] -= 1
                    named[text].update(batch["item_ids"][row].as_py() or ())
                hit = np.cumsum(edges[:-1]) > 0
                counts = W.sums(hit, found.offsets)
                for text in range(len(run)):
                    a, b = found.offsets[text], found.offsets[text + 1]
                    turns = np.flatnonzero(np.diff(np.r_[False, hit[a:b], False])) if counts[text] else ()
                    spans.append([{"start": int(x), "end": int(y)} for x, y in zip(turns[::2], turns[1::2])])
                n_words.append(found.counts())
                n_hit.append(counts)
                ids += map(sorted, named)
            columns = {"doc_id": batch["doc_id"], "n_words": np.concatenate(n_words or [np.zeros(0, int)]),
                       "n_hit": np.concatenate(n_hit or [np.zeros(0, int)]),
                       "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                       "item_ids": pa.array(ids, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_pydict(columns if last else columns | {"text": batch["text"]})

    columns = "n_words long, n_hit long, spans array<struct<start:long,end:long>>, item_ids array<string>"
    return documents.mapInArrow(search, beside_id(documents, columns if last else f"{columns}, text string"))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document shares with the items of a benchmark.

    Words are runs of digits, ASCII letters (A to Z lower-cased) and non-ASCII
    characters. Returns one row per row of `documents`: doc_id, n_words, n_hit (words
    inside a shared window), spans (their runs, as word numbers from 0, end excluded)
    and item_ids (sorted text). Null and empty texts have no words; items without id or
    text are left out; an empty benchmark hits nothing.
    """
    spark = documents.sparkSession
    found = documents.selectExpr("doc_id", "text", "cast(null as array<struct<start:long,end:long>>) spans",
                                 "cast(null as array<string>) item_ids")
    blocks = _item_blocks(benchmark)
    block = next(blocks)
    while block:
        following = next(blocks, None)
        found = _search(found, spark.sparkContext.broadcast(ItemIndex(*block)), following is None)
        if following:
            found = materialize(found, "benchmark-overlap")
        block = following
    return found
