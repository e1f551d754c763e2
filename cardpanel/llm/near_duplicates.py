"""Exact n-gram Jaccard join of a corpus with itself, through a token-group matrix.

A document is the set of its word shingles. Two documents link when their sets
have a Jaccard similarity of at least `similarity` percent. All links between
different texts count, though most pairs are never looked at:

1. Equal sets are one node from the start, so copies cost nothing further.
2. A document can only link if enough of its shingles occur in other documents.
   A fixed quarter of the hash range closes most documents; for those left, all
   shingles are counted.
3. What is left is ordered by how rare each shingle is. Linked documents share one
   of their few rarest shingles, so only those are rows of the matrix.
4. Every shingle elects a leader, the document that has most in common with others,
   to which its documents are compared. Where that links all of them, the work is done.
5. The rest are partitioned into groups of similar documents, of bounded size. The
   matrix tells which groups hold which shingles. A document that its leader did not
   link queries the groups that hold one of its rare shingles. The union of a group's
   shingles bounds the overlap with any member; only if the bound suffices is the group
   opened and the document compared with its members.

Documents already linked with each other, directly or not, are not compared again, and
no group of near copies is expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpanel.llm import words as W
from cardpanel.llm.components import connected_components
from cardpanel.llm.rows import beside_id
from cardpanel.session import discard, materialize

SHINGLE_WORDS = 5
SIMILARITY = 80
#: Share of the hash range that the first filter counts.
SLICE = 0.25
#: Shingles counted by one task.
TOKENS_PER_PART = 2_000_000
#: Ids sent to all executors at most; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Documents of a group, and queries that one task puts to it, about.
GROUP_SIZE, QUERY_BLOCK = 256, 2000

_TOKENS_SCHEMA = "part int, tokens binary, owners binary, sets binary, sizes binary"


def _shingle_sets(run: W.Texts, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found = W.words(run, W.SPACED, fold=True)
    hashes, _ = W.windows(found, size)
    counts = found.counts()
    short = {k: W.windows(found, k)[0] for k in set(counts[counts < size].tolist()) if k}
    for start, n in zip(found.offsets[:-1].tolist(), counts.tolist()):
        if n >= size:
            yield np.unique(hashes[start:start + n - size + 1])
        elif n:
            yield W.mix(short[n][start:start + 1] + np.uint64(n))
        else:
            yield np.zeros(0, np.uint64)


def _set_id(shingles: np.ndarray) -> int:
    return int(W.mix(W.mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _limit(share: float) -> np.uint64:
    """The largest hash in a share of the hash range."""
    return np.uint64(min(2 ** 64 - 1, int(share * 2 ** 64)))


def shingle_profiles(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, set_id (a 64-bit hash of the whole shingle set) and n_slice (its shingles in SLICE)."""
    limit = _limit(SLICE)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, slices = [], [], []
            for run in W.texts(batch["text"]):
                for shingles in _shingle_sets(run, size):
                    sizes.append(len(shingles))
                    ids.append(_set_id(shingles))
                    slices.append(int(np.searchsorted(shingles, limit, "right")))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in (sizes, ids, slices))],
                ["doc_id", "n_shingles", "set_id", "n_slice"])

    return documents.select("doc_id", "text").mapInArrow(
        profile, beside_id(documents, "n_shingles long, set_id long, n_slice long"))


def _token_rows(documents: DataFrame, size: int, share: float, parts: int) -> DataFrame:
    """Shingles below a share of the hash range, dealt over `parts` by their hash.

    One row holds what a run of texts has for one part: shingle hashes, the index
    of the set that owns each, and the ids and sizes of these sets.
    """
    limit = _limit(share)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in W.texts(batch["text"], 8 * W.BLOCK_BYTES):
                sets = {_set_id(s): s for s in _shingle_sets(run, size) if len(s)}
                if not sets:
                    continue
                ids = np.array(list(sets), np.int64)
                sizes = np.array([len(s) for s in sets.values()], np.int64)
                kept = [s[:np.searchsorted(s, limit, "right")] for s in sets.values()]
                owners = np.repeat(np.arange(len(ids), dtype=np.int32), [len(s) for s in kept])
                tokens = np.concatenate(kept)
                part = (tokens % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                rows = []
                for p in np.flatnonzero(np.diff(cuts)).tolist():
                    chosen = order[cuts[p]:cuts[p + 1]]
                    own, inner = np.unique(owners[chosen], return_inverse=True)
                    rows.append((p, tokens[chosen].tobytes(), inner.astype(np.int32).tobytes(),
                                 ids[own].tobytes(), sizes[own].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)],
                        ["part", "tokens", "owners", "sets", "sizes"])

    return documents.select("doc_id", "text").mapInArrow(deal, _TOKENS_SCHEMA)


def _gather(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Distinct (shingle, set) of one part in that order, set sizes, and in how many sets each shingle is."""
    tokens, sets, sizes = [], [], []
    for t, o, s, n in zip(*(table[c].to_pylist() for c in ("tokens", "owners", "sets", "sizes"))):
        owner = np.frombuffer(o, np.int32)
        tokens.append(np.frombuffer(t, np.uint64))
        sets.append(np.frombuffer(s, np.int64)[owner])
        sizes.append(np.frombuffer(n, np.int64)[owner])
    tokens, sets, sizes = map(np.concatenate, (tokens, sets, sizes))
    order = np.lexsort((sets, tokens))
    tokens, sets, sizes = tokens[order], sets[order], sizes[order]
    new = np.r_[True, (tokens[1:] != tokens[:-1]) | (sets[1:] != sets[:-1])]
    tokens, sets, sizes = tokens[new], sets[new], sizes[new]
    first = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
    holders = np.diff(np.r_[first, len(tokens)])
    return tokens, sets, sizes, np.repeat(holders, holders)


def _shared_counts(table: pa.Table) -> pa.Table:
    """How many of its shingles in this part a set has in common with others; sets without any have no row."""
    _, sets, _, holders = _gather(table)
    ids, shared = np.unique(sets[holders > 1], return_counts=True)
    return pa.table({"set_id": ids, "shared": shared.astype(np.int64)})


def _shared_tokens(table: pa.Table) -> pa.Table:
    """Each (set, shingle) of this part that other sets have too, with the shingle's number of holders."""
    tokens, sets, sizes, holders = _gather(table)
    shared = np.flatnonzero(holders > 1)
    shared = shared[np.argsort(sets[shared], kind="stable")]  # rows of one set together compress well
    return pa.table({"set_id": sets[shared], "n": sizes[shared], "holders": holders[shared].astype(np.int64),
                     "token": tokens[shared].view(np.int64)})


def _parts(spark, tokens: float) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(tokens / TOKENS_PER_PART) + 1)


def _members(documents: DataFrame, profiles: DataFrame, size: int, similarity: int) -> DataFrame:
    """Sets that other sets could cover well enough: set_id, n, their shared shingles, rarest first, how
    many of these are matrix rows, and the mean number of holders, largest for the text that others copied."""
    spark = documents.sparkSession
    total = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    spare = F.expr(f"n - ceil(n * {similarity} / 100)")  # shingles that a linked document may lack
    first = (_token_rows(documents, size, SLICE, _parts(spark, total * SLICE))
             .groupBy("part").applyInArrow(_shared_counts, "set_id long, shared long")
             .groupBy("set_id").agg(F.sum("shared").alias("shared")))
    copies = profiles.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("n_slice").alias("n_slice"))
    private = F.col("n_slice") - F.coalesce("shared", F.lit(0))
    left = materialize(copies.join(first, "set_id", "left").where(private <= spare)
                       .select("doc_id", F.col("n").alias("n_shingles")), "open-documents")
    count, tokens = left.agg(F.count("*"), F.sum("n_shingles")).first()
    ids = left.select(F.col("doc_id").alias("open_id"))
    ids = F.broadcast(ids) if count <= BROADCAST_IDS else ids
    # Null-safe: some sets are only those of documents without an id.
    texts = documents.join(ids, F.col("doc_id").eqNullSafe(F.col("open_id")), "left_semi")
    counted = (_token_rows(texts, size, 1, _parts(spark, tokens or 0)).groupBy("part")
               .applyInArrow(_shared_tokens, "set_id long, n long, holders long, token long").groupBy("set_id")
               .agg(F.first("n").alias("n"), F.sum("holders").alias("holders"),
                    F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("shared")))
    sets = materialize(counted.withColumn("rows", spare - (F.col("n") - F.size("shared")) + 1).where("rows > 0")
                       .select("set_id", "n", F.col("shared.token").alias("tokens"), F.col("rows").cast("int").alias("rows"),
                               (F.col("holders") / F.col("n")).alias("weight")), "shingle-sets")
    discard(left)
    return sets


def _links(pairs: DataFrame, members: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) of sets whose Jaccard similarity suffices."""
    side = lambda x: members.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("tokens").alias(f"tokens_{x}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .withColumn("common", F.size(F.array_intersect("tokens_a", "tokens_b")))
            .where(f"100 * common >= {similarity} * (n_a + n_b - common)").select("a", "b"))


def _pair(x: str, y: str) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _open_group(similarity: int):
    """Links between queries and the members of one group, one for each query and component at most."""

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(members):
            sets = [np.array(t, np.int64) for t in members["tokens"].to_pylist()]
            ids, sizes, components = (members[c].to_numpy() for c in ("set_id", "n", "component"))
            tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            order = np.argsort(tokens, kind="stable")
            owner = owner[order]
            union, first = np.unique(tokens[order], return_index=True)
            ends = np.r_[first[1:], len(tokens)]
            for query, n, own, held in zip(*(queries[c].to_pylist() for c in ("set_id", "n", "component", "tokens"))):
                place = np.searchsorted(union, held)
                place = place[np.r_[union, 0][place] == held]
                place = place[place < len(union)]
                if 100 * len(place) < similarity * n:
                    continue
                common = np.bincount(np.concatenate([owner[a:b] for a, b in zip(first[place], ends[place])]), minlength=len(sets))
                linked = np.flatnonzero((100 * common >= similarity * (n + sizes - common)) & (components != own))
                for i in linked[np.unique(components[linked], return_index=True)[1]].tolist():
                    found.append((query, int(ids[i])))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return search


def _further_links(rows: DataFrame, members: DataFrame, links: DataFrame, similarity: int) -> DataFrame:
    """Links that connect what the leaders left apart, from matrix rows (token, set_id)."""
    components = materialize(connected_components(links), "components")
    place = lambda df: df.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    placed = materialize(place(rows.select("token", "set_id")), "placed-matrix")
    main = (placed.groupBy("token", "component").agg(F.count("*").alias("k"))
            .groupBy("token").agg(F.max_by("component", F.struct("k", "component")).alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").drop("parts"))
    split = materialize(placed.join(main, "token"), "split-shingles")
    # Documents that share rare shingles, also through others, are a cluster, dealt over groups of bounded size.
    clusters = connected_components(split.where("component <> main").select("component", "main"), "component", "main")
    homes = (split.select("set_id", "component").distinct()
             .join(clusters.select(F.col("node").alias("component"), F.col("component").alias("home")), "component").drop("component"))
    deals = homes.groupBy("home").agg(F.ceil(F.count("*") / GROUP_SIZE).alias("deals"))
    grouped = materialize(homes.join(deals, "home").select("set_id", F.xxhash64("home", F.pmod(F.xxhash64("set_id"), "deals")).alias("group")), "groups")
    matrix = split.join(grouped, "set_id").select("token", "group").distinct()
    asked = materialize(split.where("component <> main").select("token", "set_id").join(matrix, "token")
                        .select("set_id", "group").distinct(), "queries")
    blocks = asked.groupBy("group").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks"))
    full = place(members.select("set_id", "n", "tokens"))
    queries = asked.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks")).drop("blocks").join(full, "set_id")
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])  # apart from the members' equal columns
    asked_members = (grouped.join(blocks, "group").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                     .drop("blocks").join(full, "set_id"))
    found = materialize(queries.groupBy("group", "block").cogroup(asked_members.groupBy("group", "block"))
                        .applyInArrow(_open_group(similarity), "a long, b long"), "group-links")
    discard(components, placed, split, grouped, asked)
    return found


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) per row.

    Words are runs without ASCII white space, A to Z lower-cased. A text of fewer
    than `size` words is one shingle; null and empty texts have none and link with
    nothing. Rows that repeat a doc_id count as documents of their own. Further
    columns are ignored; an empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    profiles = materialize(shingle_profiles(documents, size), "shingle-profiles")
    members = _members(documents, profiles, size, similarity)
    rows = materialize(members.select("set_id", "n", "weight", F.explode(F.slice("tokens", F.lit(1), F.col("rows"))).alias("token")), "matrix")

    leaders = rows.groupBy("token").agg(
        F.max(F.struct("weight", F.col("set_id").alias("leader"), F.col("n").alias("n_leader"))).alias("best"),
        F.count("*").alias("k")).where("k > 1").select("token", "best.leader", "best.n_leader")
    near = (rows.join(leaders, "token").where("set_id <> leader")
            .where(f"100 * least(n, n_leader) >= {similarity} * greatest(n, n_leader)")
            .select(*_pair("set_id", "leader")).distinct())
    links = materialize(_links(near, members, similarity), "links")
    further = _further_links(rows, members, links, similarity)
    joined = connected_components(links.unionByName(further))
    discard(members, rows, links, further)

    labels = (profiles.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
              .join(joined.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    smallest = labels.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = labels.join(smallest, "component").select("set_id", "component_id")
    return (profiles.join(labels, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
