"""Nearest neighbours by a pruned proximity graph in each shard.

Vectors are dealt into shards. In each shard a directed graph links every vector to
near ones in different directions: a greedy search proposes neighbours, and one is
dropped if a kept neighbour is clearly nearer to it than the vector itself. A beam
search along these links then answers the queries, and the shards' answers are merged.

Long vectors have large inner products whatever their direction, which misleads a search by distance. So a shard has a graph for
each band of lengths. Bands are searched from the longest vectors down, as long as their length still allows a better answer.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.llm.shipping import ship_package

FOUND = "query_id bigint, found array<struct<minus_score:double,vec_id:bigint>>"


class Graph:
    """A graph over the rows of ``points`` for searches by Euclidean distance."""

    def __init__(self, points: np.ndarray, degree: int = 32, beam: int = 64, slack: float = 1.2, batch: int = 256):
        self.points, self.degree, self.beam, self.slack = points.astype(np.float32), degree, beam, slack
        self.norms = np.einsum("nd,nd->n", self.points, self.points)
        n = len(points)
        rng = np.random.default_rng(n)
        self.entry = int(np.argmin(self._distances(self.points.mean(axis=0)[None], np.arange(n)[None])[0]))
        self.links = np.full((n, degree), -1, np.int64)
        if n > 1:
            self.links[:, : degree // 4] = rng.integers(0, n, (n, degree // 4))
            order = rng.permutation(n)
            for at in range(0, n, batch):
                self._insert(order[at : at + batch])
        self._reach_all()

    def _reach_all(self) -> None:
        """Give rows that pruning has cut off a link from the nearest row that is reached and has none such yet."""
        self.links = np.column_stack([self.links, np.full(len(self.links), -1)])
        reached = np.zeros(len(self.links), bool)
        new = np.array([self.entry])
        while True:
            while len(new):
                reached[new] = True
                new = np.unique(self.links[new])
                new = new[(new >= 0) & ~reached[new]]
            if reached.all():
                break
            lost = int(np.argmin(reached))
            free = np.flatnonzero(reached & (self.links[:, -1] < 0))
            self.links[free[np.argmin(self._distances(self.points[[lost]], free[None])[0])], -1] = lost
            new = np.array([lost])

    def _distances(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distance of each query to its own row of ids, less the query's norm."""
        return self.norms[ids] - 2 * np.matmul(self.points[ids], queries[:, :, None])[:, :, 0]

    def search(self, queries: np.ndarray, beam: int, wide: int = 4) -> np.ndarray:
        """The ids of the ``beam`` nearest rows met, nearest first, -1 where there are fewer."""
        rows = np.arange(len(queries))[:, None]
        queries = queries.astype(np.float32)
        met = np.zeros((len(queries), len(self.points) + 1), bool)  # the last column stands for no row
        ids = np.full((len(queries), beam), -1)
        far = np.full(ids.shape, np.inf, np.float32)
        done = np.ones(ids.shape, bool)
        ids[:, 0], done[:, 0] = self.entry, False
        far[:, 0] = self._distances(queries, ids[:, :1])[:, 0]
        met[:, [self.entry, -1]] = True
        while not done.all():
            nearest = np.argsort(done, axis=1, kind="stable")[:, :wide]
            fresh = ~done[rows, nearest]
            done[rows, nearest] = True
            new = np.where(fresh[:, :, None], self.links[ids[rows, nearest]], -1).reshape(len(queries), -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[met[rows, new]] = -1
            met[rows, new] = True
            distance = np.where(new >= 0, self._distances(queries, new), np.inf)
            ids, far = np.concatenate([ids, new], axis=1), np.concatenate([far, distance], axis=1)
            done = np.concatenate([done, new < 0], axis=1)
            best = np.argsort(far, axis=1, kind="stable")[:, :beam]
            ids, far, done = ids[rows, best], far[rows, best], done[rows, best]
        return ids

    def _prune(self, nodes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Up to ``degree`` neighbours for each node, chosen among its row of candidates."""
        rows = np.arange(len(nodes))
        others = np.sort(others, axis=1)
        others[:, 1:][others[:, 1:] == others[:, :-1]] = -1
        points = self.points[others]
        norms = self.norms[others]
        to_node = norms - 2 * np.matmul(points, self.points[nodes][:, :, None])[:, :, 0] + self.norms[nodes][:, None]
        left = np.where((others >= 0) & (others != nodes[:, None]), to_node, np.inf)
        kept = np.full((len(nodes), self.degree), -1)
        for k in range(self.degree):
            best = np.argmin(left, axis=1)
            real = np.isfinite(left[rows, best])
            if not real.any():
                break
            kept[real, k] = others[rows, best][real]
            between = norms + norms[rows, best][:, None] - 2 * np.matmul(points, points[rows, best][:, :, None])[:, :, 0]
            left[self.slack**2 * between <= to_node] = np.inf
            left[rows, best] = np.inf
        return kept

    def _insert(self, nodes: np.ndarray) -> None:
        near = self.search(self.points[nodes], self.beam)
        self.links[nodes] = self._prune(nodes, np.concatenate([near, self.links[nodes]], axis=1))
        source = np.repeat(nodes, self.degree)
        target = self.links[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        ends, first, times = np.unique(target, return_index=True, return_counts=True)
        by_size = np.argsort(times)
        for part in np.array_split(by_size, max(1, len(ends) // 512)):
            width = int(times[part].max(initial=0))
            at = first[part][:, None] + np.arange(width)
            back = np.where(np.arange(width) < times[part][:, None], source[np.minimum(at, len(source) - 1)], -1)
            self.links[ends[part]] = self._prune(ends[part], np.concatenate([self.links[ends[part]], back], axis=1))


class Band:
    """Vectors of about one length, searched for the largest inner product."""

    def __init__(self, vectors: np.ndarray, norms: np.ndarray, first: int):
        self.vectors, self.first, self.longest = vectors, first, float(np.sqrt(norms.max()))
        # With this extra coordinate the nearest point is the one of largest inner product.
        self.graph = Graph(np.column_stack([vectors, np.sqrt(norms.max() - norms)]) / self.longest)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the best vectors met for each query, and their exact inner products; -inf where there are fewer."""
        near = self.graph.search(np.column_stack([queries, np.zeros(len(queries))]) / np.linalg.norm(queries, axis=1)[:, None], min(beam, len(self.vectors)))
        scores = np.matmul(self.vectors[near], queries[:, :, None])[:, :, 0]
        scores[near < 0] = -np.inf
        return near + self.first, scores


def length_bands(vectors: np.ndarray, ratio: float = 1.1) -> list[Band]:
    """Bands of vectors in order of falling length, in each of which lengths differ by ``ratio`` at most."""
    norms = np.einsum("nd,nd->n", vectors, vectors)
    bands, at = [], 0
    while at < len(vectors):
        end = int(np.searchsorted(-norms, -norms[at] / ratio**2, "right"))
        bands.append(Band(vectors[at:end], norms[at:end], at))
        at = end
    return bands


def search_bands(bands: list[Band], queries: np.ndarray, k: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The candidates of all bands for each query, and their scores. Bands too short to hold one of the ``k`` best are left out."""
    nodes, scores = np.zeros((len(queries), 0), np.int64), np.zeros((len(queries), 0))
    lengths = np.linalg.norm(queries, axis=1)
    for band in bands:
        least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(queries), -np.inf)
        open_ = np.flatnonzero(lengths * band.longest * (1 + 1e-9) >= least)
        if len(open_):
            near, score = band.search(queries[open_], beam)
            more = np.zeros((len(queries), near.shape[1]), np.int64), np.full((len(queries), near.shape[1]), -np.inf)
            more[0][open_], more[1][open_] = near, score
            nodes, scores = np.concatenate([nodes, more[0]], axis=1), np.concatenate([scores, more[1]], axis=1)
    return nodes, scores


def search_shard(k: int, beam: int) -> Callable:
    def search(table: pa.Table, asked: pa.Table) -> pa.Table:
        matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
        if not table.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "found": pa.array([], _found_type())})
        vectors, ids, queries = matrix(table), table["vec_id"].to_numpy(), matrix(asked)
        order = np.argsort(ids, kind="stable")
        # Equal vectors share one node; no answer needs more than k + 1 of their smallest ids.
        points, node = np.unique(vectors[order], axis=0, return_inverse=True)
        longest = np.argsort(-np.einsum("nd,nd->n", points.astype(np.float64), points), kind="stable")
        points, node = points[longest].astype(np.float64), np.argsort(longest)[node.ravel()]
        by_node = np.argsort(node.ravel(), kind="stable")
        members = np.split(ids[order][by_node], np.flatnonzero(np.diff(node.ravel()[by_node])) + 1)
        bands = length_bands(points)
        answers = []
        for at in range(0, len(queries), 256):
            part = queries[at : at + 256].astype(np.float64)
            near, scores = search_bands(bands, part, k + 1, beam)
            for own, nodes, score in zip(asked["query_id"].to_numpy()[at : at + 256].tolist(), near, scores):
                # k + 1 nodes hold k rows besides the query's own; equal scores come along.
                least = np.partition(score, -k - 1)[-k - 1] if len(score) > k else -np.inf
                best = np.flatnonzero((score >= least) & (score > -np.inf))
                found = [(-float(score[j]), int(i)) for j in best for i in members[nodes[j]][: k + 1] if i != own]
                answers.append([{"minus_score": s, "vec_id": i} for s, i in sorted(found)[:k]])
        return pa.table({"query_id": asked["query_id"], "found": pa.array(answers, _found_type())})

    return search


def _found_type() -> pa.DataType:
    return pa.list_(pa.struct([("minus_score", pa.float64()), ("vec_id", pa.int64())]))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, shard_rows: int = 16_384, beam: int = 128, query_rows: int = 1 << 17, max_shard_rows: int = 131_072
) -> DataFrame:
    """For each query row the ``k`` rows of largest inner product, its own row left out.

    ``vectors`` has vec_id (whole number) and embedding (array of floats); other columns are
    left out. Returns query_id, rank from 1, vec_id and score in double precision; of
    equal scores the smaller id comes first. Null or zero vectors, those with null or non-finite components and
    rows without an id take no part, and vectors are only compared with those of their
    length. Rows that share id and vector count once. The search is approximate: ``beam`` is how many
    candidates a search keeps in a shard. Shards have about ``shard_rows`` vectors up to 64 of them, then they grow with
    the table up to ``max_shard_rows``, as every query visits every shard. A task
    answers about ``query_rows`` queries on one shard, so its memory is bounded; more queries
    take more tasks, each of which builds the shard's graph.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    exact = "array<float>" if vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType()) else "array<double>"
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast(exact).alias("vector"), is_query.alias("asks")
    )
    n, n_queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    shards = max(1, min(-(-n // shard_rows), 64), -(-n // max(shard_rows, max_shard_rows)))
    blocks = max(1, -(-n_queries // query_rows))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    part_of = lambda seed, parts: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")
    length = F.size("vector").alias("length")
    dealt = rows.select("vec_id", "vector", length, part_of(0, shards).alias("shard")).distinct().withColumn("block", every(blocks))
    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector", length, part_of(1, blocks).alias("block")).distinct()
    task = ["shard", "block", "length"]
    found = dealt.groupBy(*task).cogroup(asked.withColumn("shard", every(shards)).groupBy(*task)).applyInArrow(search_shard(k, beam), FOUND)
    merged = found.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return merged.select("query_id", F.posexplode("found").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus_score")).alias("score")
    )
