"""Approximate nearest neighbours by inner product, from robustly pruned graphs.

Vectors are dealt over shards.  In each shard a directed graph is grown: a greedy
search from the middle proposes neighbours for a new vector, and pruning drops a
neighbour if one already kept is closer to it by a factor, so that edges point in
different directions.  A query walks every shard's graph with a beam of candidates.
An added coordinate gives all vectors the same length, which makes the closest
vector the one with the largest inner product.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.session import run_dir
from cartwise.sources.sinks import write_table

SHARD_VECTORS = 10_000
QUERY_BLOCK = 5_000
DEGREE = 32
BEAM = 64
#: Candidates that a query keeps; more than in building, as its answers count.
QUERY_BEAM = 192
#: A neighbour goes if a kept one is closer to it than the vector itself by this factor.
RELAXATION = 1.2
#: Candidates that a search follows at a time, and searches made side by side.
STEPS = 4
TOGETHER = 512


def search(vectors: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and squared distances of the ``beam`` closest vectors found for each query, closest first.

    Row number ``len(vectors)`` fills places for which nothing was found.
    """
    none, n = len(vectors), len(queries)
    padded = np.vstack([vectors, np.full((1, vectors.shape[1]), 1e6, np.float32)])
    lengths = (padded ** 2).sum(axis=1)
    seen = np.zeros((n, none + 1), dtype=bool)
    seen[:, [entry, none]] = True
    found = np.full((n, beam), none)
    found[:, 0] = entry
    score = lengths[found] - 2 * np.einsum("nbd,nd->nb", padded[found], queries)
    followed = found == none
    rows = np.arange(n)[:, None]
    active = np.arange(n)
    while len(active):
        waiting = np.where(followed[active], np.inf, score[active])
        pick = np.argpartition(waiting, STEPS - 1, axis=1)[:, :STEPS]
        usable = ~np.take_along_axis(followed[active], pick, axis=1)
        followed[active[:, None], pick] = True
        near = np.where(usable[:, :, None], graph[np.minimum(found[active[:, None], pick], none - 1)], none).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = none
        near[seen[active[:, None], near]] = none
        seen[active[:, None], near] = True
        new = lengths[near] - 2 * np.einsum("nbd,nd->nb", padded[near], queries[active])
        all_score = np.hstack([score[active], new])
        best = np.argpartition(all_score, beam - 1, axis=1)[:, :beam]
        found[active] = np.take_along_axis(np.hstack([found[active], near]), best, axis=1)
        score[active] = np.take_along_axis(all_score, best, axis=1)
        followed[active] = np.take_along_axis(np.hstack([followed[active], near == none]), best, axis=1)
        active = active[~followed[active].all(axis=1)]
    order = np.argsort(score, axis=1, kind="stable")
    return found[rows, order], score[rows, order] + (queries ** 2).sum(axis=1)[:, None]


def prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Up to ``degree`` neighbours in different directions for each point; ``len(vectors)`` marks none."""
    none = len(vectors)
    padded = np.vstack([vectors, np.zeros((1, vectors.shape[1]), np.float32)])
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = none
    candidates[candidates == points[:, None]] = none
    own = padded[candidates]
    to_point = ((own - vectors[points][:, None]) ** 2).sum(axis=2)
    to_point[candidates == none] = np.inf
    order = np.argsort(to_point, axis=1)
    candidates, to_point = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(to_point, order, axis=1)
    own = np.take_along_axis(own, order[:, :, None], axis=1)
    lengths = (own ** 2).sum(axis=2)
    between = lengths[:, :, None] + lengths[:, None] - 2 * own @ own.transpose(0, 2, 1)
    alive, rows = candidates != none, np.arange(len(points))
    out = np.full((len(points), degree), none)
    for k in range(degree):
        pick = alive.argmax(axis=1)
        live = alive[rows, pick]
        if not live.any():
            break
        out[live, k] = candidates[rows, pick][live]
        alive &= RELAXATION ** 2 * between[rows, pick] > to_point
        alive[rows, pick] = False
    return out


def build_graph(vectors: np.ndarray, seed: int = 5) -> tuple[np.ndarray, int]:
    """Neighbours of each vector and the row where searches start.

    Vectors join in growing groups; each group searches the graph of those before.
    """
    none = len(vectors)
    graph = np.full((none, DEGREE), none)
    entry = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(seed).permutation(none)
    order = np.append(entry, order[order != entry])
    done = 1
    while done < none:
        new = order[done:done + min(done, TOGETHER)]
        found, _ = search(vectors, graph, entry, vectors[new])
        graph[new] = prune(vectors, new, np.hstack([found, np.tile(new[:8], (len(new), 1))]))
        source, target = np.repeat(new, DEGREE), graph[new].ravel()
        source, target = source[target < none], target[target < none]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        points, first, counts = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(points), counts.max()), none)
        back[np.repeat(np.arange(len(points)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
        for i in range(0, len(points), TOGETHER):
            some = points[i:i + TOGETHER]
            width = counts[i:i + TOGETHER].max()
            graph[some] = prune(vectors, some, np.hstack([graph[some], back[i:i + TOGETHER, :width]]))
        done += len(new)
    return graph, entry


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float32).reshape(-1, dims)


def build_index(vectors: DataFrame, shards: int) -> DataFrame:
    """One row per shard and number of dimensions: its ids, different vectors and graph.

    Equal vectors are one point of the graph, which lists all their ids.
    """

    def run(key: tuple, table: pa.Table) -> pa.Table:
        ids = np.array(table.column("vec_id").to_pylist(), dtype=np.int64)
        matrix = _matrix(table.column("embedding"), key[1].as_py())
        order = np.argsort(ids)
        different, owner = np.unique(matrix[order], axis=0, return_inverse=True)
        members = np.argsort(owner.ravel(), kind="stable")
        lengths = (different.astype(np.float64) ** 2).sum(axis=1)
        lifted = np.column_stack([different, np.sqrt(lengths.max() - lengths)]).astype(np.float32)
        graph, entry = build_graph(lifted)
        return pa.table({
            "shard": [key[0].as_py()], "dims": [key[1].as_py()], "entry": [entry], "ids": [ids[order][members].tobytes()],
            "counts": [np.bincount(owner.ravel()).astype(np.int64).tobytes()], "vectors": [different.tobytes()],
            "lift": [lifted[:, -1].tobytes()], "graph": [graph.astype(np.int32).tobytes()]},
            schema=pa.schema([("shard", pa.int32()), ("dims", pa.int32()), ("entry", pa.int64())] + [
                (n, pa.binary()) for n in ("ids", "counts", "vectors", "lift", "graph")]))

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return dealt.groupBy("shard", "dims").applyInArrow(
        run, "shard int, dims int, entry long, ids binary, counts binary, vectors binary, lift binary, graph binary")


def search_index(index: DataFrame, queries: DataFrame, shards: int, blocks: int, k: int) -> DataFrame:
    """The ``k`` nearest found for each query in each shard, other than the query itself."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(key: tuple, shard: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if shard.num_rows and asked.num_rows:
            s, dims = shard.to_pylist()[0], key[2].as_py()
            ids, counts = np.frombuffer(s["ids"], np.int64), np.frombuffer(s["counts"], np.int64)
            first = np.cumsum(counts) - counts
            vectors = np.frombuffer(s["vectors"], np.float32).reshape(-1, dims)
            lifted = np.column_stack([vectors, np.frombuffer(s["lift"], np.float32)])
            graph = np.frombuffer(s["graph"], np.int32).reshape(-1, DEGREE)
            query_ids, wanted = asked.column("vec_id").to_pylist(), _matrix(asked.column("embedding"), dims)
            beam = max(QUERY_BEAM, 2 * k)
            for i in range(0, len(wanted), TOGETHER):
                part = wanted[i:i + TOGETHER]
                if len(vectors) <= beam:
                    found = np.tile(np.arange(len(vectors)), (len(part), 1))
                else:
                    found, _ = search(lifted, graph, s["entry"], np.column_stack([part, np.zeros(len(part), np.float32)]), beam)
                for query_id, query, near in zip(query_ids[i:i + TOGETHER], part, found):
                    near = near[near < len(vectors)]
                    score = (vectors[near].astype(np.float64) * query.astype(np.float64)).sum(axis=1)
                    own = [(-x, int(v), query_id) for x, p in zip(score.tolist(), near) for v in ids[first[p]:first[p] + min(counts[p], k + 1)]]
                    rows += sorted(r for r in own if r[1] != query_id)[:k]
        return pa.table({"query_id": [r[2] for r in rows], "vec_id": [r[1] for r in rows], "score": [-r[0] for r in rows]}, schema=schema)

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).select("*", every(shards, "shard"))
    return index.select("*", every(blocks, "block")).groupBy("shard", "block", "dims").cogroup(
        asked.groupBy("shard", "block", "dims")).applyInArrow(run, "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest of ``vectors``.

    Both tables have ``vec_id`` and ``embedding``.  Nearness is the inner product in
    double precision; ties go to the smaller id.  A query is no neighbour of the
    vector with its own id.  Vectors that are null, empty or zero, or hold null or
    non-finite numbers, take no part, and only vectors of equal length are compared.
    Ids must be unique; other columns are ignored; an empty table gives no rows.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(finite & F.exists("embedding", lambda x: x != 0)).select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"), F.size("embedding").alias("dims"))

    vectors, queries = usable(vectors), usable(queries)
    shards, blocks = max(1, ceil(vectors.count() / SHARD_VECTORS)), max(1, ceil(queries.count() / QUERY_BLOCK))
    index = write_table(build_index(vectors, shards), run_dir(vectors.sparkSession, "neighbour-graphs"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return search_index(index, queries, shards, blocks, k).withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
