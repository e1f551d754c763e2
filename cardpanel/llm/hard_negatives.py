"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Scores are exact inner products of whole numbers, 256 times the components rounded down.
For each anchor and each eight dimensions a table holds the sums of all 256 subsets of the
anchor's components. A row's vector is stored as bit planes, so that each of its bytes
names one subset; looking the bytes up and adding, with a shift from plane to plane,
gives the score without a multiplication.

Anchors and rows are dealt to blocks of bounded size, and every pair of blocks is a task
of its own, however the rows are spread over labels. Each task returns its best rows
per anchor only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardpanel.llm.byte_pairs import gather
from cardpanel.session import materialize

SCALE = 256
#: Components from here on can't be scored in 64 bits.
TOO_LARGE = 2.0 ** 54
#: Rows of a block at most and, while there are few blocks, at least (about).
LARGE_BLOCK, SMALL_BLOCK = 1 << 16, 1 << 11
#: Anchors whose tables are looked up together, and rows scored at once.
ANCHORS, ROWS = 64, 1024


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bits of whole numbers (two's complement) as bytes [row, plane, eight dimensions]."""
    return np.stack([np.packbits(values >> p & 1, 1, "little") for p in range(planes)], 1)


def from_planes(packed: np.ndarray) -> np.ndarray:
    """The numbers whose bits `bit_planes` packed."""
    bits = np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(packed.shape[1], dtype=np.int64)
    weights[-1] *= -1
    return np.einsum("rpd,p->rd", bits, weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums [eight dimensions, subset, anchor] of the components that each subset selects."""
    parts = anchors.T.reshape(-1, 8, len(anchors))
    table = np.zeros((len(parts), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        table[:, 1 << bit:2 << bit] = table[:, :1 << bit] + parts[:, bit, None]
    return table


def scores(table: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Inner product of each row with each anchor."""
    total = np.zeros((len(packed), table.shape[2]), table.dtype)
    found = np.empty_like(total)
    top = packed.shape[1] - 1
    for plane in range(top, -1, -1):
        total *= 2
        add = np.subtract if plane == top else np.add  # the highest plane holds the signs
        for part in range(len(table)):
            np.take(table[part], packed[:, plane, part], 0, found, "clip")
            add(total, found, total)
    return total


class Block:
    """Ids, label numbers and bit planes of some rows, in order of label and id."""

    def __init__(self, rows: pa.Table, labels: pa.Array, planes: int):
        label = pa.compute.index_in(rows["label"], labels).to_numpy()
        ids = rows["vec_id"].to_numpy()
        self.order = np.lexsort((ids, label))
        self.id, self.label = ids[self.order], label[self.order]
        bits = rows["bits"].combine_chunks()
        offsets = np.frombuffer(bits.buffers()[1], np.int32)[bits.offset:]
        data = np.frombuffer(bits.buffers()[2], np.uint8)[offsets[0]:offsets[len(ids)]]
        self.packed = data.reshape(len(ids), planes, -1)[self.order]


def best_rows(rows: Block, anchors: Block, query: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool,
              best: int, dtype: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its `best` rows of the anchor's label, or of other ones, whose score lies from low to high.

    `query` holds each query's anchor, in ascending order. Returns queries, ids and scores; higher scores
    come first, of equal ones the smaller id. No row answers a query of its own id.
    """
    results = []
    for first in range(0, len(anchors.id), ANCHORS):
        some = slice(first, first + ANCHORS)
        label, own = anchors.label[some], anchors.id[some]
        to = slice(*np.searchsorted(query, (first, first + ANCHORS)))
        owner, least, most = query[to] - first, low[to].copy(), high[to]
        # Rows of one label stand together: only these are scored for positives.
        begin, end = np.searchsorted(rows.label, (label[0], label[-1] + 1)) if same_label else (0, len(rows.id))
        table = subset_sums(from_planes(anchors.packed[some]).astype(dtype))
        kept = np.zeros((3, 0), np.int64)
        for at in range(begin, end if len(owner) else begin, ROWS):
            chunk = slice(at, min(at + ROWS, end))
            score = scores(table, rows.packed[chunk])
            allowed = ((rows.label[chunk, None] == label) == same_label) & (rows.id[chunk, None] != own)
            asked = score[:, owner]
            row, place = np.nonzero((asked >= least) & (asked <= most) & allowed[:, owner])
            if not len(row):
                continue
            kept = np.concatenate([kept, [place, rows.id[chunk][row], asked[row, place]]], 1)
            kept = kept[:, np.lexsort((kept[1], -kept[2], kept[0]))]
            rank = np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0])
            full = rank == best - 1
            least[kept[0, full]] = kept[2, full]
            kept = kept[:, rank < best]
        results.append(kept + np.array([[to.start], [0], [0]]))
    return tuple(np.concatenate(results, 1))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    `vectors` has whole-number ids (vec_id), labels of any type and arrays of numbers (embedding).
    An anchor's positives are the `positives` best other rows of its label. Each gets the
    `negatives` best rows of other labels whose score is at least `low_percent` and at most
    `high_percent` of its own. Equal scores go by the smaller id. All anchors meet all rows.

    Rows without an id, label or vector, and those with a component that is null, not
    finite or too large to score, take no part. Of rows with the same id only that with the smallest
    label, then vector, counts. A shorter vector counts as continued by zeros.
    Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.transform("embedding", lambda x: x.cast("double")).alias("x"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    # NaN is larger than all numbers here, and an unknown component leaves the condition unknown.
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("x", lambda x: F.abs(x) < TOO_LARGE))
    n, n_anchors, dimensions, peak = rows.agg(
        F.count(F.lit(1)), F.count_if("is_anchor"), F.max(F.size("x")),
        F.max(F.array_max(F.transform("x", F.abs)))).first()
    dimensions, peak = max(1, dimensions or 0), int(SCALE * (peak or 0)) + 1
    planes = peak.bit_length() + 1
    dtype = np.int32 if dimensions * peak ** 2 < 1 << 31 else np.int64

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch["x"]).to_numpy()
            values = np.zeros((len(batch), -(-dimensions // 8) * 8), np.int64)
            values[np.repeat(np.arange(len(batch)), sizes), gather(np.zeros(len(batch), np.int64), sizes)] = np.floor(
                SCALE * batch["x"].flatten().to_numpy())
            bits = [row.tobytes() for row in bit_planes(values, planes)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["is_anchor"], pa.array(bits, pa.binary())],
                                             names=["vec_id", "label", "is_anchor", "bits"])

    label_type = vectors.schema["label"].dataType.simpleString()
    packed = rows.mapInArrow(pack, f"vec_id long, label {label_type}, is_anchor boolean, bits binary")
    packed = materialize(packed.groupBy("vec_id").agg(F.min(F.struct("label", "bits", "is_anchor")).alias("row"))
                         .select("vec_id", "row.*"), "bit-planes")
    blocks = max(-(-n // LARGE_BLOCK), min(4 * spark.sparkContext.defaultParallelism, -(-n // SMALL_BLOCK)), 1)
    anchor_blocks = max(-(-n_anchors // LARGE_BLOCK), 1)

    def meet(anchors: DataFrame, answer, schema: str) -> DataFrame:
        """Bring each block of anchors together with each block of rows."""
        def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
            table = table.toDF(*table.columns)  # columns of its own, as both sides come from one table
            table = table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)))
            table = table.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))
            return table.repartition(blocks * anchor_blocks, "row_block", "anchor_block")

        all_rows = dealt(packed.drop("is_anchor"), "row_block", blocks, "anchor_block", anchor_blocks)
        asking = dealt(anchors, "anchor_block", anchor_blocks, "row_block", blocks)

        def answer_block(left: pa.Table, right: pa.Table) -> pa.Table:
            if not len(left) or not len(right):
                return pa.table(dict.fromkeys(names, pa.array([], pa.int64())))
            labels = pa.chunked_array([*left["label"].chunks, *right["label"].chunks]).unique()
            return pa.table(dict(zip(names, answer(Block(left, labels, planes), Block(right, labels, planes), right))))

        names = [column.split()[0] for column in schema.split(", ")]
        keys = ["row_block", "anchor_block"]
        return all_rows.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(answer_block, schema)

    def find_positives(found: Block, anchors: Block, _: pa.Table) -> tuple[np.ndarray, ...]:
        query, limit = np.arange(len(anchors.id)), np.full(len(anchors.id), np.iinfo(np.int64).max)
        query, ids, score = best_rows(found, anchors, query, -limit, limit, True, positives, dtype)
        return anchors.id[query], ids, score

    def find_negatives(found: Block, anchors: Block, table: pa.Table) -> tuple[np.ndarray, ...]:
        wanted = table["positives"].combine_chunks().take(pa.array(anchors.order))
        query = np.repeat(np.arange(len(anchors.id)), pa.compute.list_value_length(wanted).to_numpy())
        wanted = wanted.flatten()
        positive, aim = wanted.field("positive_id").to_numpy(), wanted.field("positive_score").to_numpy()
        low, high = -(-low_percent * aim // 100), high_percent * aim // 100
        place, ids, score = best_rows(found, anchors, query, low, high, False, negatives, dtype)
        return anchors.id[query[place]], positive[place], ids, aim[place], score

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    anchors = packed.where("is_anchor").drop("is_anchor")
    found = meet(anchors, find_positives, "anchor_id long, positive_id long, positive_score long")
    found = (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
             .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    found = meet(anchors.join(found, "vec_id"), find_negatives,
                 "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
