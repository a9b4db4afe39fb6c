"""Exact search for the rows with the largest inner products, by cover trees over queries and data.

Data and queries meet in blocks.  In a block both have a cover tree; a query node
and a data node are compared only if the largest product that their centres and
covering radii allow can still reach the worst k-th score of the node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAF = 256
QUERY_LEAF = 64  # fewer than data rows, as one bound has to hold for all of them
FANOUT = 32


@dataclass
class Node:
    """Points within ``radius`` of a centre; a leaf has no children."""

    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, members: np.ndarray | None = None, centre: int = 0, shrink: float = 0.7, leaf: int = LEAF) -> Node:
    """Nodes whose children's centres are far apart and cover all their points within ``shrink`` times the radius."""
    members = np.arange(len(points)) if members is None else members
    away = np.linalg.norm(points[members] - points[centre], axis=1)
    node = Node(members, points[centre], float(away.max()))
    if len(members) <= leaf or node.radius == 0:
        return node
    best, owner, centres, pick = away.copy(), np.zeros(len(members), np.int64), [centre], 0
    while best.max() > shrink * node.radius and len(centres) < FANOUT:  # then the radii are wider, but still exact
        pick = int(best.argmax())
        far = np.linalg.norm(points[members] - points[members[pick]], axis=1)
        closer = far < best
        best[closer], owner[closer] = far[closer], len(centres)
        centres.append(members[pick])
    if len(centres) > 1:
        node.children = [cover_tree(points, members[owner == i], c, shrink, leaf) for i, c in enumerate(centres) if (owner == i).any()]
    return node


class DualSearch:
    """The best ``k`` data rows of every query, found node pair by node pair."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int):
        exact = float(np.abs(queries).max()) * float(np.abs(data).max()) * queries.shape[1] < 2 ** 53
        self.q, self.x = (queries.astype(float), data.astype(float)) if exact else (queries, data)
        order = np.argsort(data_ids, kind="stable")  # so that ties go to the smaller place
        self.x, self.query_ids, self.data_ids, self.k = self.x[order], query_ids, data_ids[order], k
        self.scores = np.full((len(queries), k), -np.inf if exact else np.iinfo(np.int64).min)
        self.scores = self.scores.astype(self.x.dtype)
        self.places = np.full((len(queries), k), -1)  # of data rows; -1 is none yet
        self.products = 0
        self._visit(cover_tree(queries.astype(float), leaf=QUERY_LEAF), cover_tree(self.x.astype(float)))

    def _worst(self, group: Node) -> float:
        """What a data row has to reach to be among the best of any query of the group."""
        full = (self.places[group.members, -1] >= 0).all()
        return self.scores[group.members, -1].min() if full else -np.inf

    @staticmethod
    def _most(groups: list[Node], nodes: list[Node]) -> np.ndarray:
        """The largest product that a pair of points of two nodes can have, for each pair."""
        (q, q_radius), (x, x_radius) = ((np.array([n.centre for n in part]), np.array([n.radius for n in part])) for part in (groups, nodes))
        most = q @ x.T + q_radius[:, None] * np.linalg.norm(x, axis=1) + x_radius * (np.linalg.norm(q, axis=1) + q_radius)[:, None]
        return most * (1 + 1e-9 * np.sign(most)) + 1e-6

    def _visit(self, group: Node, node: Node) -> None:
        """Compare the wider of two nodes part by part, the most promising parts first."""
        if not group.children and not node.children:
            self._compare(group.members, node.members)
            return
        split = bool(group.children) and (not node.children or group.radius > node.radius)
        groups, nodes = (group.children, [node]) if split else ([group], node.children)
        most = self._most(groups, nodes).ravel()
        for i in np.argsort(-most):
            part, other = (groups[i], node) if split else (group, nodes[i])
            if most[i] >= self._worst(part):
                self._visit(part, other)

    def _compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = self.q[queries] @ self.x[rows].T
        self.products += scores.size
        useful = ((scores >= self.scores[queries, -1:]) | (self.places[queries, -1:] < 0)).any(0)
        if not useful.any():
            return
        rows, scores = rows[useful], scores[:, useful]
        own = self.data_ids[rows] == self.query_ids[queries][:, None]  # a query is no candidate of its own
        scores = np.concatenate([self.scores[queries], scores], 1)
        places = np.concatenate([self.places[queries], np.where(own, -1, rows)], 1)
        order = np.lexsort((places, -scores, places < 0), axis=1)[:, :self.k]
        self.scores[queries], self.places[queries] = np.take_along_axis(scores, order, 1), np.take_along_axis(places, order, 1)


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _search_block(k: int):
    schema = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(queries: pa.Table, data: pa.Table) -> pa.Table:
        if not len(queries) or not len(data):
            return schema.empty_table()
        ids = np.asarray(queries.column("vec_id"))
        found = DualSearch(_matrix(queries), ids, _matrix(data), np.asarray(data.column("vec_id")), k)
        rows, places = np.nonzero(found.places >= 0)
        return pa.table([np.asarray(queries.column("query"))[rows], ids[rows], found.data_ids[found.places[rows, places]],
                         found.scores[rows, places].astype(np.int64)], schema=schema)
    return run


def _every(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, data_rows: int = 4096, query_rows: int = 2048) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both tables have vec_id and vector (array of long).  Ties go to the smaller
    vec_id.  Rows with a query's own vec_id are not its candidates, and vectors of
    different length never meet.  Rows without vec_id or vector take no part, and
    equal query rows count once.  Memory of a task is bounded by the two block sizes.
    """
    known = "vec_id is not null and vector is not null and size(vector) > 0"
    vectors = vectors.select("vec_id", "vector").where(known)
    queries = queries.select("vec_id", "vector").where(known).distinct().withColumn("query", F.xxhash64("vec_id", "vector"))
    blocks, groups = -(-vectors.count() // data_rows) or 1, -(-queries.count() // query_rows) or 1
    left = queries.withColumns({"dim": F.size("vector"), "g": F.pmod("query", F.lit(groups)).cast("int")}).withColumn("b", _every(blocks))
    right = vectors.withColumns({"dim": F.size("vector"), "b": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")}).withColumn(
        "g", _every(groups))
    found = left.groupBy("dim", "g", "b").cogroup(right.groupBy("dim", "g", "b")).applyInArrow(
        _search_block(k), "query long, query_id long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all others, on components in steps of 1/256."""
    whole = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(whole).select("vec_id", F.expr(
        "transform(embedding, x -> floor(256 * cast(x as double)))").alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
