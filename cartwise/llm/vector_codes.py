"""Compresses vectors into short codes by exact K-Means over parts of them.

A vector is cut into parts of equal length, and each part is replaced by the number of
the nearest entry of that position's codebook.  Codebooks are refined by Lloyd's rounds
over whole numbers, so results don't depend on how rows are dealt over tasks.

Each block of vectors has one cover tree for each position, built once.  A tree's node
covers parts within its radius, which are neighbours in one order, so that running sums
give the sum of any subtree.  In each round a subtree joins an entry as a whole when the
triangle inequality leaves no other; only parts in doubtful leaves are compared one by one.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import run_dir
from cartwise.sources.sinks import write_table

#: Different parts that a leaf of a tree holds, at most.
LEAF = 8
#: Components are held within this distance from zero, so that squared distances fit 64 bits.
LARGEST = 2 ** 26


class CoverTree(NamedTuple):
    """Different points in an order in which every node's are neighbours; nodes lie level by level."""

    points: np.ndarray  # in tree order
    sums: np.ndarray  # running sums of the points, each as often as vectors hold it; starts with zeros
    counts: np.ndarray  # running sums of these numbers of vectors
    centre: np.ndarray  # per node: the number of its middle point
    radius: np.ndarray
    start: np.ndarray  # per node: its first point, and the one behind its last
    end: np.ndarray
    child: np.ndarray  # per node: its first child, and how many follow; none for leaves
    children: np.ndarray


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def cover_tree(points: np.ndarray, counts: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """The tree of some different points, and the number that each point in tree order had before.

    The root covers all points.  Each level halves the distance: within a node, the first
    point not yet covered becomes the middle of a child that takes all uncovered points
    within that distance, starting with the node's own middle.  So middles of one node's
    children are further apart than the distance, and every point is within its node's radius.
    """
    order = np.arange(len(points))
    nodes: list[list[float]] = []
    level = [(0, len(points))]  # nodes of one level, by their place in the order
    reach = float(np.sqrt(squared(points, points[0]).max()))
    while level:
        below: list[tuple[int, int]] = []
        reach /= 2
        for start, end in level:
            own = order[start:end].copy()
            distance = squared(points[own], points[own[0]])
            radius = float(np.sqrt(distance.max()))
            first_child = len(below)
            if len(own) > LEAF and radius > 0:
                at = start
                while len(own):
                    near = distance <= reach * reach
                    near[0] = True
                    taken = own[near]
                    order[at:at + len(taken)] = taken
                    below.append((at, at + len(taken)))
                    at, own = at + len(taken), own[~near]
                    if len(own):
                        distance = squared(points[own], points[own[0]])
            nodes.append([start, radius, start, end, first_child, len(below) - first_child])
        # Children lie behind all nodes known so far.
        for node in nodes[len(nodes) - len(level):]:
            node[4] += len(nodes)
        level = below
    table = np.array(nodes).reshape(-1, 6)
    centre, start, end, child, children = table[:, [0, 2, 3, 4, 5]].astype(np.int64).T
    points, counts = points[order], counts[order]
    sums = np.vstack([np.zeros_like(points[:1]), np.cumsum(points * counts[:, None], axis=0)])
    return CoverTree(points, sums, np.append(0, np.cumsum(counts)), centre, table[:, 1], start, end, child, children), order


def assign(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of points in tree order (``start``, ``end``) and the number of each one's nearest entry; ties go to the first.

    Entries that are too far away for a node are not compared with its children.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    nodes, possible = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
    while len(nodes):
        distance = np.sqrt(squared(tree.points[tree.centre[nodes]][:, None], entries).astype(np.float64))
        distance[~possible] = np.inf
        radius = tree.radius[nodes][:, None]
        # Rounded distances are a little off; what they can't decide is left to exact ones.
        nearest = distance.min(axis=1, keepdims=True)
        possible &= distance - radius <= (nearest + radius) * (1 + 1e-9) + 1e-9
        sure = possible.sum(axis=1) == 1
        found.append((tree.start[nodes[sure]], tree.end[nodes[sure]], possible[sure].argmax(axis=1)))
        leaf = ~sure & (tree.children[nodes] == 0)
        sizes = (tree.end - tree.start)[nodes[leaf]]
        points = np.repeat(tree.start[nodes[leaf]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        found.append((points, points + 1, squared(tree.points[points][:, None], entries).argmin(axis=1)))
        inner = ~sure & ~leaf
        sizes = tree.children[nodes[inner]]
        possible = np.repeat(possible[inner], sizes, axis=0)
        nodes = np.repeat(tree.child[nodes[inner]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return tuple(np.concatenate(part) for part in zip(*found))


def plant_trees(vectors: DataFrame, dims: int, parts: int, scale: int) -> DataFrame:
    """One row per block of vectors: their ids, labels, and for each position the tree of their parts and each vector's place in it."""
    schema = pa.schema([("vec_id", pa.list_(pa.int64())), ("label", pa.list_(pa.int64())), ("trees", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            trees = []
            for part in cut_vectors(batch.column("embedding").flatten().to_numpy().reshape(-1, dims), parts, scale):
                points, owner, counts = np.unique(part, axis=0, return_inverse=True, return_counts=True)
                tree, order = cover_tree(points, counts)
                trees.append((tree, np.argsort(order)[owner.ravel()].astype(np.int32)))
            yield pa.RecordBatch.from_pylist([{"vec_id": batch.column("vec_id").to_pylist(), "label": batch.column("label").to_pylist(),
                                               "trees": pickle.dumps(trees)}], schema=schema)

    return vectors.mapInArrow(run, "vec_id array<long>, label array<long>, trees binary")


def cut_vectors(vectors: np.ndarray, parts: int, scale: int) -> list[np.ndarray]:
    """Whole-numbered parts of equal length, the last ones filled up with zeros."""
    whole = np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)
    width = -(-whole.shape[1] // parts)
    return np.split(np.pad(whole, ((0, 0), (0, width * parts - whole.shape[1]))), parts, axis=1)


def refine(trees: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry moved to the rounded-down mean of the parts nearest to it; unused ones stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = [np.zeros_like(c) for c in codebooks], [np.zeros(len(c), np.int64) for c in codebooks]
        for batch in batches:
            for block in batch.column("trees").to_pylist():
                for i, (tree, _) in enumerate(pickle.loads(block)):
                    start, end, entry = assign(tree, codebooks[i])
                    np.add.at(sums[i], entry, tree.sums[end] - tree.sums[start])
                    np.add.at(counts[i], entry, tree.counts[end] - tree.counts[start])
        rows = [(i, j, d, int(x), int(n)) for i, s in enumerate(sums) for j, n in enumerate(counts[i]) if n for d, x in enumerate(s[j])]
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "entry", "dim", "total", "n"), r)) for r in rows], schema=pa.schema(
            [("part", pa.int32()), ("entry", pa.int32()), ("dim", pa.int32()), ("total", pa.int64()), ("n", pa.int64())]))

    moved = [c.copy() for c in codebooks]
    found = trees.select("trees").mapInArrow(run, "part int, entry int, dim int, total long, n long") \
        .groupBy("part", "entry", "dim").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    for r in found.collect():  # one row for each number in the codebooks
        moved[r.part][r.entry, r.dim] = r.total // r.n
    return moved


def encode(trees: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (one byte for each part) and ``error`` (squared distance to what the code stands for)."""
    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("code", pa.binary()), ("error", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, block in zip(batch.column("vec_id"), batch.column("label"), batch.column("trees").to_pylist()):
                codes, error = np.zeros((len(ids), len(codebooks)), np.uint8), np.zeros(len(ids), np.int64)
                for i, (tree, place) in enumerate(pickle.loads(block)):
                    start, end, entry = assign(tree, codebooks[i])
                    order = np.argsort(start)
                    own = np.repeat(entry[order], (end - start)[order])
                    codes[:, i] = own[place]
                    error += squared(tree.points, codebooks[i][own])[place]
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], schema=schema)

    return trees.mapInArrow(run, "vec_id long, label long, code binary, error long")


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebook of each position.

    Components become whole numbers, rounded down after multiplication with ``scale`` and
    kept within ``LARGEST``.  A codebook starts as the parts of the ``entries`` (at most 256)
    vectors with the smallest ids, null ids last.  Vectors that are null, empty, or hold
    null or non-finite components take no part, nor do those of another length than the
    vector with the smallest id.  Repeated rows are coded alike and count each time;
    other columns are ignored; an empty table gives no codes and no codebooks.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    dims = len(first[0].embedding) if first else 0
    first = [r.embedding for r in first if len(r.embedding) == dims]
    codebooks = cut_vectors(np.array(first), parts, scale) if first else []
    trees = write_table(plant_trees(vectors.where(F.size("embedding") == dims), dims, parts, scale), run_dir(vectors.sparkSession, "cover-trees"))
    for _ in range(rounds if first else 0):
        codebooks = refine(trees, codebooks)
    return encode(trees, codebooks), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` with their errors, also summed by label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    codes = write_table(codes, run_dir(spark, "vector-codes"))
    digest = hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel()).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return codes.alias("c").join(by_label.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
