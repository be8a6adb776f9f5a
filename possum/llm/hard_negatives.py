"""Hard negatives of anchor vectors, mined with a secondary sort.

Anchors meet all other rows in blocks. A first pass keeps each anchor's best
rows of its own label, the positives. Every positive opens a window of scores
below its own in which negatives count as hard; a second pass keeps, per block,
the best rows of other labels for each window, so no block sends on more than
the result can use.

All kept pairs are then dealt by anchor and sorted inside each partition by
falling score, positives before negatives, and id. One pass over that stream
opens a window at each positive and gives out negatives as they come by; it
remembers the open windows of one anchor and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.components import settle

BLOCK_ROWS = 1 << 14
GROUP_ROWS = 1 << 12
CELLS_AT_ONCE = 1 << 22  # scores that a task holds at a time

PAIRS = "anchor_id long, score long, negative boolean, id long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where no sum can lose a digit."""
    norms = [np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max()) for m in (left, right)]
    if norms[0] * norms[1] < 2**52:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _first(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``count`` highest allowed scores, ties to the leftmost."""
    ranked = np.where(allowed, scores, np.iinfo(np.int64).min)
    if ranked.shape[1] > count:
        least = np.partition(ranked, -count, axis=1)[:, -count]
        allowed = allowed & (ranked >= least[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def _met(choose: Callable, negative: bool) -> Callable:
    """Task that scores one group of anchors against one block and sends on the chosen pairs."""

    def run(key: tuple, anchors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(anchors) and len(block):
            block = block.sort_values("id")
            ids, labels, points = block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"])
            step = max(1, CELLS_AT_ONCE // len(block))
            for at in range(0, len(anchors), step):
                own = anchors.iloc[at:at + step]
                names = own["anchor_id"].to_numpy()
                scores = _products(_matrix(own["vector"]), points)
                row, column = choose(own, scores, labels[None, :] == own["label"].to_numpy()[:, None], ids[None, :] != names[:, None])
                parts.append(pd.DataFrame({"anchor_id": names[row], "score": scores[row, column], "negative": negative, "id": ids[column]}))
        found = pd.concat(parts) if parts else pd.DataFrame({"anchor_id": [], "score": [], "negative": [], "id": []})
        return found.drop_duplicates().astype({"anchor_id": "int64", "score": "int64", "negative": "bool", "id": "int64"})

    return run


def _positives(count: int) -> Callable:
    return lambda anchors, scores, alike, other: _first(scores, alike & other, count)


def _negatives(count: int, low: int, high: int) -> Callable:
    def choose(anchors: pd.DataFrame, scores: np.ndarray, alike: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = [], []
        for place in range(max(map(len, anchors["scores"]), default=0)):
            held = np.array([i for i, s in enumerate(anchors["scores"]) if len(s) > place])
            best = np.array([s[place] for s in anchors["scores"] if len(s) > place], dtype=np.int64)[:, None]
            near = 100 * scores[held]
            row, column = _first(scores[held], ~alike[held] & (low * best <= near) & (near <= high * best), count)
            rows.append(held[row])
            columns.append(column)
        return np.concatenate(rows), np.concatenate(columns)

    return choose


def emit_negatives(batches: Iterator[pa.RecordBatch], count: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Walk pairs sorted by anchor, falling score, positives first, and id; yield each window's first negatives."""
    anchor = last = None
    windows: list[list[int]] = []  # positive id, its score, negatives given out
    names = [f.split()[0] for f in MINED.split(", ")]
    schema = pa.schema([(n, pa.int32() if n == "rank" else pa.int64()) for n in names])
    for batch in batches:
        out = []
        for pair in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "negative", "id"))):
            if pair == last:
                continue
            last = pair
            if pair[0] != anchor:
                anchor, windows = pair[0], []
            _, score, negative, name = pair
            if not negative:
                windows.append([name, score, 0])
                continue
            for window in windows:
                if window[2] < count and low * window[1] <= 100 * score <= high * window[1]:
                    window[2] += 1
                    out.append((anchor, window[0], window[2], name, window[1], score))
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema=schema)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", scale: int = 256,
) -> DataFrame:
    """The first ``negatives`` hard negatives for each of an anchor's first ``positives`` positives.

    Components become whole numbers, floor(``scale`` * x), and scores are their
    inner products; higher ones come first, ties by smaller id. Positives are
    other rows of the anchor's label. A row of another label is a hard negative
    if its score lies between ``low`` and ``high`` percent of the positive's.

    Rows whose id, label or vector is NULL, empty, or holds a NULL or non-finite
    component take no part; vectors only meet those of their own length; rows
    repeated whole count once. Pairs without a hard negative, anchors without a
    positive and empty tables give no row.
    """
    x = F.col(vector_column)
    number = lambda v: v.cast("double")
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(number(v)) & (F.abs(number(v)) < float("inf")), F.lit(False)))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & (F.size(x) > 0) & finite).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(number(v) * scale)).alias("vector"), is_anchor.alias("asks"),
    ).distinct()
    anchors = rows.where("asks").select(F.col("id").alias("anchor_id"), "label", "vector")
    blocks, groups = max(1, -(-rows.count() // BLOCK_ROWS)), max(1, -(-anchors.count() // GROUP_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ["length", "group", "block"]
    dealt = rows.select(
        "id", "label", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(groups).alias("group")
    )
    dealt = dealt.toDF(*dealt.columns)  # names of its own, since anchors are some of the same rows

    def meet(asking: DataFrame, choose: Callable, negative: bool) -> DataFrame:
        asking = asking.withColumns({"length": F.size("vector"), "group": F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int")})
        asking = asking.withColumn("block", every(blocks))
        return asking.groupBy(*cell).cogroup(dealt.groupBy(*cell)).applyInPandas(_met(choose, negative), PAIRS)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = meet(anchors, _positives(positives), False).withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place")
    found = settle(found)
    scores = found.groupBy("anchor_id").agg(F.collect_list("score").alias("scores"))
    pairs = found.unionByName(meet(anchors.join(scores, "anchor_id"), _negatives(negatives, low, high), True))
    ordered = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return ordered.mapInArrow(lambda batches: emit_negatives(batches, negatives, low, high), MINED)
