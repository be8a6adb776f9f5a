"""Exact top-k search by inner product over cover trees of queries and data.

The data is dealt into cells around pivot vectors, the top of the tree; each
cell knows its radius. A query first meets a part of its own cell, which gives
it k scores that the result can only better. No inner product with a vector of
a cell exceeds the product with its pivot plus what the radius allows, so the
query is then sent only to cells that may hold something as good.

Where queries meet vectors of a cell, both are indexed by cover trees and the
trees are walked together. A pair of nodes is dropped with all below it if its
bound lies under the worst k-th score of the query node's queries.

Identical vectors are indexed once with their smallest ids, so a vector that
repeats without end costs one point.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.components import settle

MOST_CELLS = 512  # pivots travel with every task
CELL_ROWS = 1 << 12  # fewer rows don't get a cell of their own
BLOCK_ROWS = 1 << 14
GROUP_ROWS = 1 << 12
LEAF_ROWS = 64
PRODUCTS_AT_ONCE = 1 << 21


class Node:
    """A point of a cover tree with the rows that it covers; leaves have no children."""

    __slots__ = ("rows", "centre", "radius", "children")

    def __init__(self, rows: np.ndarray, centre: np.ndarray, radius: float) -> None:
        self.rows, self.centre, self.radius = rows, centre, radius
        self.children: list[Node] = []


def _net(points: np.ndarray, node: Node, reach: float) -> list[Node]:
    """Children that cover a node's rows within ``reach`` and lie further apart than that.

    The node's own point is the first of them. If the rows lie so far apart
    that a child covers fewer than four, there is no net: comparing the rows
    one by one costs no more.
    """
    left, centre, made = node.rows, node.centre, []
    while len(left):
        distance = np.sqrt(((points[left] - centre) ** 2).sum(axis=1))
        near = distance <= reach
        made.append(Node(left[near], centre, float(distance[near].max(initial=0.0))))
        left = left[~near]
        if len(made) >= 16 and len(node.rows) - len(left) < 4 * len(made):
            return []
        if len(left):
            centre = points[left[0]]
    return made


def cover_tree(points: np.ndarray, leaf: int = LEAF_ROWS) -> Node:
    """Halve the covering radius from level to level, down to small or scattered leaves."""
    rows = np.arange(len(points))
    root = Node(rows, points[0], float(np.sqrt(((points - points[0]) ** 2).sum(axis=1).max())))
    open_nodes = [root]
    while open_nodes:
        node = open_nodes.pop()
        if len(node.rows) > leaf and node.radius:
            node.children = _net(points, node, node.radius / 2)
            open_nodes += node.children
    return root


def highest(products: np.ndarray, centre_norms, centre_radii, norm, radius) -> np.ndarray:
    """Bound of all inner products between two balls, given the product of their centres."""
    size = (centre_norms + centre_radii) * (norm + radius)
    return products + size - centre_norms * norm + 1e-9 * size + 1e-6


class _Best:
    """The k best scores and ids of each query so far."""

    def __init__(self, queries: np.ndarray, names: np.ndarray, points: np.ndarray, ids: np.ndarray, filled: np.ndarray, k: int, floor: np.ndarray) -> None:
        self.queries, self.names, self.points, self.ids, self.filled, self.k, self.floor = queries, names, points, ids, filled, k, floor
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), -1, np.int64)

    def worst(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[rows, -1], self.floor[rows])

    def offer(self, rows: np.ndarray, near: np.ndarray) -> None:
        """Let queries ``rows`` take what they can use of points ``near``."""
        scores = self.queries[rows] @ self.points[near].T
        least = self.worst(rows)
        if len(near) > self.k:
            # One of the first k + 1 points may be the query itself.
            least = np.maximum(least, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        row, column = np.nonzero(scores >= least[:, None])
        usable = self.filled[near[column]] & (self.ids[near[column]] != self.names[rows[row], None])
        pair, place = np.nonzero(usable)
        old, kept = np.nonzero(~np.isneginf(self.scores[rows]))
        owner = np.concatenate([old, row[pair]])
        score = np.concatenate([self.scores[rows[old], kept], scores[row[pair], column[pair]]])
        name = np.concatenate([self.found[rows[old], kept], self.ids[near[column[pair]], place]])
        order = np.lexsort((name, -score, owner))
        owner, score, name = owner[order], score[order], name[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        first = rank < self.k
        self.scores[rows[owner[first]], rank[first]] = score[first]
        self.found[rows[owner[first]], rank[first]] = name[first]


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, point_ids: np.ndarray, k: int,
           filled: np.ndarray | None = None, floor: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best points, ties to smaller ids; missing places score minus infinity.

    A point may carry several ids, one column each; ``filled`` tells which
    places of ``point_ids`` hold one (all, if not given). A query never finds
    its own id, and needn't find scores below its ``floor``.
    """
    filled = np.ones(point_ids.shape, bool) if filled is None else filled
    floor = np.full(len(queries), -np.inf) if floor is None else floor
    best = _Best(queries, query_ids, points, point_ids, filled, k, floor)
    pairs = [(cover_tree(queries), [cover_tree(points)])]
    while pairs:
        asking, nodes = pairs.pop()
        centres = np.stack([n.centre for n in nodes])
        radii = np.array([n.radius for n in nodes])
        bounds = highest(centres @ asking.centre, np.linalg.norm(centres, axis=1), radii, np.linalg.norm(asking.centre), asking.radius)
        order = [i for i in np.argsort(-bounds) if bounds[i] >= best.worst(asking.rows).min()]
        nodes = [nodes[i] for i in order]
        if any(n.children for n in nodes) and (not asking.children or max(n.radius for n in nodes) >= asking.radius):
            pairs.append((asking, [below for n in nodes for below in n.children or [n]]))
        elif nodes and asking.children:
            pairs += [(child, nodes) for child in asking.children]
        else:
            for node, bound in zip(nodes, bounds[order]):
                step = max(1, PRODUCTS_AT_ONCE // len(node.rows))
                for at in range(0, len(asking.rows), step):
                    rows = asking.rows[at:at + step]
                    rows = rows[best.worst(rows) <= bound]
                    if len(rows):
                        best.offer(rows, node.rows)
    return best.scores, best.found


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _meet(k: int):
    """Task that searches one block of a cell for one group of queries."""

    def run(key: tuple, queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(points):
            return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="int64")})
        ids = np.zeros((len(points), k + 1), np.int64)
        filled = np.zeros(ids.shape, bool)
        for row, held in enumerate(points["ids"]):
            ids[row, :len(held)], filled[row, :len(held)] = held, True
        names, floor = queries["query_id"].to_numpy(), queries["floor"].to_numpy(dtype=np.float64)
        scores, found = search(_matrix(queries["vector"]), names, _matrix(points["vector"]), ids, k, filled, np.where(np.isnan(floor), -np.inf, floor))
        held = ~np.isneginf(scores)
        return pd.DataFrame({"query_id": np.repeat(names, k)[held.ravel()], "vec_id": found[held], "score": scores[held].astype(np.int64)})

    return run


def _cell_of(pivots: dict[int, np.ndarray]):
    """The nearest pivot of each vector's own length and the distance to it; cell 0 if there is none."""

    @F.pandas_udf("cell int, distance double")
    def cell(vectors: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"cell": np.zeros(len(vectors), np.int32), "distance": np.zeros(len(vectors))})
        lengths = vectors.map(len).to_numpy()
        for length in np.unique(lengths):
            if length in pivots:
                rows = np.flatnonzero(lengths == length)
                own, centres = _matrix(vectors.iloc[rows]), pivots[length]
                near = ((centres ** 2).sum(axis=1) - 2 * own @ centres.T).argmin(axis=1)
                out.loc[rows, "cell"] = near.astype(np.int32)
                out.loc[rows, "distance"] = np.sqrt(((own - centres[near]) ** 2).sum(axis=1))
        return out

    return cell


def _cells_worth(pivots: dict[int, np.ndarray], radii: dict[int, np.ndarray]):
    """The cells that may hold a vector as good as a query's floor."""

    @F.pandas_udf("array<int>")
    def worth(vectors: pd.Series, floors: pd.Series) -> pd.Series:
        out = []
        for vector, floor in zip(vectors, floors.to_numpy(dtype=np.float64)):
            centres = pivots.get(len(vector))
            if centres is None:
                out.append([0])
                continue
            query, reach = np.asarray(vector, np.float64), radii[len(vector)]
            bounds = highest(centres @ query, np.linalg.norm(centres, axis=1), reach, np.linalg.norm(query), 0.0)
            out.append(np.flatnonzero((reach >= 0) & ~(bounds < floor)).tolist())
        return pd.Series(out)

    return worth


def top_k(vectors: DataFrame, is_query, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` best-scoring other rows for every row that ``is_query`` (a condition) selects.

    Components become whole numbers, floor(``scale`` * x), and the score is
    their inner product. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to smaller ids, and a query with fewer candidates has
    fewer rows. Rows whose id or vector is NULL, empty, or holds a NULL or
    non-finite component take no part; vectors only meet those of their own
    length; rows that repeat an id and vector count once.

    Pivots are at most ``MOST_CELLS`` of the vectors; which ones changes the
    speed, never the result.
    """
    x = F.col(vector_column)
    number = lambda v: v.cast("double")
    usable = F.col(id_column).isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda v: F.coalesce(~F.isnan(number(v)) & (F.abs(number(v)) < float("inf")), F.lit(False))
    )
    whole = vectors.where(usable).select(
        F.col(id_column).cast("long").alias("id"), F.transform(x, lambda v: F.floor(number(v) * scale)).alias("vector"), is_query.alias("asks")
    )
    # The k + 1 smallest ids of a vector are enough: a query skips its own.
    first = Window.partitionBy("vector").orderBy("id")
    distinct = settle(
        whole.select("id", "vector").distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    cells = min(MOST_CELLS, max(1, distinct.count() // CELL_ROWS))
    chosen = pd.Series([r.vector for r in distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(cells).collect()], dtype=object)
    pivots = {length: _matrix(own) for length, own in chosen.groupby(chosen.map(len))}

    placed = lambda df: df.withColumn("near", _cell_of(pivots)("vector")).withColumns(
        {"length": F.size("vector"), "cell": F.col("near.cell"), "distance": F.col("near.distance")}
    ).drop("near")
    points = settle(placed(distinct))
    cell = ["length", "cell"]
    sizes = points.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"), F.max("distance").alias("radius"))
    radii = {length: np.full(len(own), -1.0) for length, own in pivots.items()}  # -1: no vector lies there
    for r in sizes.where(F.col("length").isin(list(pivots))).collect():
        radii[r.length][r.cell] = r.radius
    dealt = points.join(sizes, cell).withColumn("block", F.pmod(F.xxhash64("vector"), F.col("blocks")).cast("int"))

    queries = placed(whole.where("asks").select(F.col("id").alias("query_id"), "vector").distinct())
    one_block = F.pmod(F.xxhash64("query_id"), F.col("blocks")).cast("int")
    tried = queries.join(sizes, cell).select("query_id", "vector", *cell, one_block.alias("block"), F.lit(None).cast("double").alias("floor"))
    pairs = "query_id long, vec_id long, score long"
    # Columns of their own on both sides, since queries are some of the same rows.
    grouped = lambda df, keys, *columns: df.select(*keys, *columns).toDF(*keys, *columns).groupBy(*keys)
    near = grouped(tried, [*cell, "block"], "query_id", "vector", "floor").cogroup(grouped(dealt, [*cell, "block"], "vector", "ids")).applyInPandas(_meet(k), pairs)
    floors = near.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).cast("double").alias("floor"))

    worth = _cells_worth(pivots, radii)("vector", "floor")
    asking = settle(queries.select("query_id", "vector", "length").join(floors, "query_id", "left").withColumn("cell", F.explode(worth)))
    groups = asking.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias("groups"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asked = asking.join(groups, cell).join(sizes, cell).withColumn("group", F.pmod(F.xxhash64("query_id"), F.col("groups")).cast("int")).withColumn("block", every("blocks"))
    held = dealt.join(groups, cell).withColumn("group", every("groups"))
    part = [*cell, "group", "block"]
    found = grouped(asked, part, "query_id", "vector", "floor").cogroup(grouped(held, part, "vector", "ids")).applyInPandas(_meet(k), pairs)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
