"""Quality rules: plain counts, and how far a text is from its language.

A text's shares of character classes and of common words are compared with those of
all texts of its language by the Jensen-Shannon distance. Short texts vary too much
for that and are judged by it only from a least length on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpanel.llm import words as W
from cardpanel.llm.rows import beside_id
from cardpanel.session import materialize

SYMBOLS = b"#*$%&|<>"
#: Very common words of English, German, French and Spanish.
COMMON_WORDS = ("the of and to in a is that for it was on with as be by this are from or "
                "der die und das ist nicht ein eine zu mit den von sich auf für im dem des "
                "le la les et un une est que dans pour qui pas sur au du ne ce il elle "
                "el los las y en es por con no se lo su para más como al del").split()
#: Character classes: lower case, upper case, digits, white space, punctuation, symbols but the bar, non-ASCII, the
#: rest, and the bar: it parts the items of menus, which would hide among texts with other symbols.
CLASSES, BAR = 9, 8
#: Words from which on the distances count, and the largest distances of a kept text. Of good texts, about 998 in 1,000
#: are within CLASS_DISTANCE; menus and texts full of symbols begin there.
LEAST_CLASS_WORDS, CLASS_DISTANCE = 50, 0.21
LEAST_COMMON_WORDS, COMMON_DISTANCE = 200, 0.3
#: Rules of the base filter: fewest words, and the largest percentage of words in repeated windows.
LEAST_WORDS, REPEATED_PERCENT = 50, 50
#: Languages sent to all executors at most; more are joined by a shuffle.
BROADCAST_LANGUAGES = 10_000


def _class_table() -> np.ndarray:
    table = np.full(256, 7, np.uint8)
    table[128:] = 6
    for k, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", W.WHITE_SPACE,
                                 b".,;:!?'\"()-", SYMBOLS)):
        table[list(members)] = k
    table[ord("|")] = BAR
    return table


_CLASS = _class_table()
_IN_LINE = ~W.byte_set(b"\n")


def _repeats(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each item, how often its text has an equal one."""
    _, place, counts = np.unique(W.mix(hashes ^ W.mix(text.astype(np.uint64))), return_inverse=True, return_counts=True)
    return counts[place]


def _measure(run: W.Texts, common: W.HashIndex) -> dict[str, np.ndarray]:
    """The counts of each text; histograms are rows of a matrix."""
    n, found = len(run), W.words(run, W.SPACED, fold=True)
    sensitive = W.words(run, W.SPACED)
    starts_character = (run.data & 0xC0) != 0x80
    kinds = _CLASS[run.data]
    text_of_byte = np.repeat(np.arange(n), np.diff(run.offsets))

    lines = W.words(run, _IN_LINE)
    word_bytes = np.r_[0, np.cumsum(W.SPACED[run.data])]
    filled = word_bytes[lines.ends] > word_bytes[lines.starts]
    text, hashes = lines.text[filled], lines.hash[filled]
    distinct = np.unique(W.mix(hashes ^ W.mix(text.astype(np.uint64))), return_index=True)[1]

    triples, inside = W.windows(sensitive, 3)
    at = np.flatnonzero(inside)
    at = at[_repeats(sensitive.text[at], triples[at]) > 1]
    repeated = np.zeros(len(sensitive.hash), bool)
    for k in range(3):
        repeated[at + k] = True

    hit, place = common.find(found.hash)
    width = len(common.hashes) + 1
    words = np.bincount(found.text[hit] * width + place, minlength=n * width).reshape(n, width)
    words[:, -1] = found.counts() - words.sum(1)
    classes = np.bincount(text_of_byte[starts_character] * CLASSES + kinds[starts_character], minlength=n * CLASSES)
    return {"n_words": found.counts(), "word_chars": W.sums(starts_character & W.SPACED[run.data], run.offsets),
            "n_symbols": W.sums((kinds == 5) | (kinds == BAR), run.offsets),
            "n_dup_lines": np.bincount(text, minlength=n) - np.bincount(text[distinct], minlength=n),
            "n_repeat_words": W.sums(repeated, sensitive.offsets), "classes": classes.reshape(n, CLASSES), "words": words}


def count_features(documents: DataFrame) -> DataFrame:
    """doc_id, lang, the counts, and the histograms `classes` and `words` per row of `documents`."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = W.HashIndex(W.words(next(W.texts(pa.array([" ".join(COMMON_WORDS)]))), W.SPACED, fold=True).hash)
        for batch in batches:
            for run in W.texts(batch["text"]):
                columns = {name: batch[name].slice(run.first, len(run)) for name in ("doc_id", "lang")}
                for name, values in _measure(run, common).items():
                    values = values.astype(np.int64)
                    columns[name] = values if values.ndim == 1 else pa.ListArray.from_arrays(
                        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())
                yield pa.RecordBatch.from_pydict(columns)

    return documents.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).mapInArrow(measure, beside_id(
        documents, "lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                   "classes array<long>, words array<long>"))


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms, each taken as shares; 0 if one is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, v: s + v)
    share = lambda x: F.transform(x, lambda v: v / total(x))
    half = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(share(counts), share(reference), lambda p, q: (half(p, q) + half(q, p)) / 2)
    return F.when((total(counts) > 0) & (total(reference) > 0), F.sqrt(F.greatest(total(terms), F.lit(0.0)))).otherwise(0.0)


def judge_quality(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, the counts, both distances, base_failed and kept per row of `documents`.

    The reference of a language is the sum over all its texts; texts without a language
    are compared with each other. Null and empty texts fail for having no words.
    """
    measured = materialize(count_features(documents), "text-counts")
    width = {"classes": CLASSES, "words": len(set(COMMON_WORDS)) + 1}
    sums = [F.array(*[F.sum(F.get(name, F.lit(k))).cast("double") for k in range(n)]).alias(f"all_{name}") for name, n in width.items()]
    languages = materialize(measured.groupBy(F.col("lang").alias("language")).agg(*sums), "languages")
    if languages.count() <= BROADCAST_LANGUAGES:  # else the texts would meet in one task per language
        languages = F.broadcast(languages)
    joined = measured.join(languages, F.col("lang").eqNullSafe(F.col("language")), "left")
    return (joined.withColumn("class_distance", divergence(F.col("classes").cast("array<double>"), F.col("all_classes")))
            .withColumn("word_distance", divergence(F.col("words").cast("array<double>"), F.col("all_words")))
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed")
                        & ((F.col("n_words") < LEAST_CLASS_WORDS) | (F.col("class_distance") <= CLASS_DISTANCE))
                        & ((F.col("n_words") < LEAST_COMMON_WORDS) | (F.col("word_distance") <= COMMON_DISTANCE)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "class_distance", "word_distance"))
