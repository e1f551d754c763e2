"""URL rules held in a cascade of Bloom filters.

The first filter holds the listed keys, the second those other keys of the corpus that
the first lets through by mistake, the third the listed keys that pass the second, and
so on until no mistake is left. As every key of the corpus took part, membership is
exact for all of them, and looking a key up takes a few bit tests and no join. The
filters grow with the list and only with the logarithm of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpanel.session import materialize

HASHES = 4
#: Bits per key of the filters after the first: one mistake in about forty.
BITS_PER_KEY = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a url; both empty without a `://` or a url."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


@dataclass
class BloomCascade:
    """The filters, each a number of bits and its 64-bit words."""

    levels: list[tuple[int, list[int]]]

    @staticmethod
    def _positions(key: Column, level: int, bits: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(HASHES * level + k)), F.lit(bits)) for k in range(HASHES)]

    def _passes(self, key: Column, level: int) -> Column:
        bits, words = self.levels[level]
        # One text, which Spark turns into one constant: a literal for each word would stall on long lists.
        held = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")
        test = F.lit(True)
        for at in self._positions(key, level, bits):
            word = F.get(held, F.floor(at / 64).cast("int"))
            test &= F.expr("1L") == F.call_function("shiftrightunsigned", word, (at % 64).cast("int")).bitwiseAND(F.lit(1))
        return test

    def contains(self, key: Column) -> Column:
        """Whether a key of the corpus is listed: the first filter that stops it tells."""
        found = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            found = F.when(self._passes(key, level), found).otherwise(F.lit(level % 2 == 1))
        return found

    def _add(self, keys: DataFrame, bits: int) -> None:
        level = len(self.levels)
        at = keys.select(F.explode(F.array(*self._positions(F.col("key"), level, bits))).alias("at"))
        words = dict(at.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(
            F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))")).collect())
        self.levels.append((bits, [words.get(k, 0) for k in range(bits // 64)]))

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> BloomCascade:
        """From the listed keys and all distinct keys of the corpus, both in a column `key`."""
        cascade, listed = cls([]), listed.select("key").dropna().distinct()
        others = universe.join(listed, "key", "left_anti")
        n, n_others = listed.count(), others.count()
        # So many bits that about as many others as listed keys pass by mistake.
        per_key = max(BITS_PER_KEY, 2 * math.log2(2 + n_others / max(1, n)))
        inside, outside = listed, others
        while n:
            cascade._add(inside, 64 * math.ceil(max(1, n * per_key / 64)))
            passed = outside.where(cascade._passes(F.col("key"), len(cascade.levels) - 1))
            inside, outside, per_key = materialize(passed, "passed-keys"), inside, BITS_PER_KEY
            n = inside.count()
        return cascade


def _keys(host: Column, path: Column, rules: list[str]) -> Column:
    """The texts a rule that fits may have, the longest first: each ending of the host in whole labels with
    each beginning of the path, as far as rules have such lengths."""
    split = [r.partition("/") for r in rules]
    labels = F.split(host, r"\.")
    endings = [F.when(F.size(labels) >= n, F.array_join(F.slice(labels, -n, n), "."))
               for n in sorted({h.count(".") + 1 for h, _, _ in split})]
    sizes = sorted({len(slash + rest) for _, slash, rest in split})
    keys = F.array_compact(F.array(*[F.when(F.length(path) >= n, F.concat(e, F.substring(path, 1, n))) for e in endings for n in sizes]))
    return F.reverse(F.array_sort(F.transform(F.array_distinct(keys), lambda k: F.struct(F.length(k).alias("n"), k.alias("key")))))


def judge_urls(pages: DataFrame, allow: list[str], block: list[str]) -> DataFrame:
    """page_id, url, host, path, rule and verdict per row of `pages`.

    A rule is a host with a path, like `example.com/en/`; it fits the host and its
    subdomains where the path starts with the rule's. Of several the longest decides. A
    url that no listed key fits, and one without a host, is allowed with a null rule.
    """
    spark, rules = pages.sparkSession, [*allow, *block]
    host, path = host_and_path()
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    keyed = parts.withColumn("keys", _keys(F.col("host"), F.col("path"), rules) if rules else F.expr("array(struct(0 n, '' key))"))
    universe = materialize(keyed.select(F.explode("keys.key").alias("key")).distinct(), "url-keys")
    listed = lambda keys: BloomCascade.build(spark.createDataFrame([(k,) for k in keys], "key string"), universe)
    blocked, allowed = listed(block), listed(allow)
    verdicts = F.transform("keys", lambda k: F.struct(k["key"].alias("rule"), F.when(
        blocked.contains(k["key"]), "block").when(allowed.contains(k["key"]), "allow").alias("verdict")))
    first = F.get(F.filter(verdicts, lambda v: v["verdict"].isNotNull()), F.lit(0))
    return keyed.withColumn("first", first).select(
        "page_id", "url", "host", "path", F.col("first.rule").alias("rule"), F.coalesce("first.verdict", F.lit("allow")).alias("verdict"))
