"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Components are whole numbers, so scores are exact.  A task scores all its vectors against a
block of anchors by packed products: the components of several vectors, made positive by
a bias, lie side by side in one wide number.  A multiplication with an anchor's component
then serves all of them, and the sum over components holds their scores in separate fields.

Only what may still be among the best leaves a task: the anchors are searched first, and the
last score that counts among them is a lower bound for the search of all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.session import run_dir
from cartwise.sources.sinks import write_table

#: Anchors that are sent to all tasks at a time.
BLOCK_ANCHORS = 50_000
#: Anchors scored at a time within a task.
TILE = 256
#: Fields of one number if they don't fit 64 bits.
WIDE_FIELDS = 32
#: Components are held within this distance from zero, so that scores fit 64 bits.
LARGEST = 2 ** 26
NO_LIMIT = 2 ** 62

BANDS = "array<struct<positive_id: long, positive_score: long, low: long, high: long>>"


def packed_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of all ``anchors`` (rows) with all ``vectors`` (columns), both whole-numbered.

    Numbers are doubles while two fields fit the 53 bits that these hold exactly,
    64-bit integers while two fit those, and else integers of any length.
    """
    bias = int(max(np.abs(anchors).max(initial=0), np.abs(vectors).max(initial=0)))
    dims = anchors.shape[1]
    width = (dims * (2 * bias) ** 2).bit_length()
    kind, fields = next(((k, bits // width) for k, bits in ((np.float64, 53), (np.uint64, 64)) if width and bits // width > 1), (object, WIDE_FIELDS))
    base = 2 ** width
    words = -(-len(vectors) // fields)
    spread = np.zeros((words * fields, dims), kind)
    spread[:len(vectors)] = (vectors + bias).astype(kind)
    spread = spread.reshape(fields, words, dims)
    packed = spread[-1]
    for field in spread[-2::-1]:
        packed = packed * kind(base) + field if kind is not object else packed * base + field
    rest = (anchors + bias).astype(kind) @ packed.T
    scores = np.empty((len(anchors), fields, words), np.int64)
    correction = bias * (anchors.sum(axis=1)[:, None] + dims * bias)
    for i in range(fields):
        above = np.floor(rest / base) if kind is np.float64 else rest // (base if kind is object else kind(base))
        scores[:, i] = (rest - above * (base if kind is object else kind(base))).astype(np.int64) - correction
        rest = above
    return scores.reshape(len(anchors), -1)[:, :len(vectors)] - bias * vectors.sum(axis=1)


def by_length(table: pa.Table | pa.RecordBatch, scale: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows with vectors of each length, and these vectors as whole numbers."""
    table = pa.table(table)
    lengths = np.array(table.column("embedding").combine_chunks().value_lengths())
    for n in np.unique(lengths):
        rows = table.filter(pa.array(lengths == n))
        flat = rows.column("embedding").combine_chunks().flatten().to_numpy()
        yield rows, np.clip(np.floor(flat.reshape(-1, n) * scale), -LARGEST, LARGEST).astype(np.int64)


def best_in_bands(asked: DataFrame, vectors: DataFrame, k: int, same_label: bool, scale: int) -> DataFrame:
    """The ``k`` best ``vectors`` for each anchor and each of its ``bands`` of scores, with their ``rank``.

    Anchors go to the tasks in blocks of fixed size, and each block meets every vector where it is read.
    """
    schema = pa.schema([(n, pa.int64()) for n in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")])
    found_sql = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    spark = asked.sparkSession
    blocks = asked.count() // BLOCK_ANCHORS + 1
    own_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    path = run_dir(spark, "vectors-found")

    def prepare(table: pa.Table) -> dict[int, tuple]:
        out = {}
        for rows, whole in by_length(table, scale):
            bands = rows.column("bands").to_pylist()
            most = max(map(len, bands))
            filled = np.array([[tuple(b.values()) for b in own] + [(0, 0, NO_LIMIT, -NO_LIMIT)] * (most - len(own)) for own in bands], np.int64)
            out[whole.shape[1]] = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), whole, filled.reshape(len(bands), most, 4)
        return out

    def search(block) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, whole in by_length(batch, scale):
                    if whole.shape[1] not in block.value:
                        continue
                    anchor_ids, anchor_labels, anchors, bands = block.value[whole.shape[1]]
                    ids, first = np.unique(rows.column("vec_id").to_numpy(), return_index=True)
                    labels, whole = rows.column("label").to_numpy()[first], whole[first]
                    for i in range(0, len(anchors), TILE):
                        own = bands[i:i + TILE]
                        score = packed_products(anchors[i:i + TILE], whole)
                        fits = (anchor_labels[i:i + TILE, None] == labels) == same_label
                        fits &= (score >= own[:, :, 2].min(axis=1)[:, None]) & (score <= own[:, :, 3].max(axis=1)[:, None])
                        fits &= anchor_ids[i:i + TILE, None] != ids
                        anchor, vector = np.nonzero(fits)
                        found = score[anchor, vector]
                        order = np.lexsort((vector, -found, anchor))  # vectors are in the order of their ids
                        anchor, vector, found = anchor[order], vector[order], found[order]
                        for band in range(own.shape[1]):
                            inside = (found >= own[anchor, band, 2]) & (found <= own[anchor, band, 3])
                            a, v, s = anchor[inside], vector[inside], found[inside]
                            best = np.arange(len(a)) - np.searchsorted(a, a) < k
                            a, v, s = a[best], v[best], s[best]
                            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                                anchor_ids[i + a], own[a, band, 0], own[a, band, 1], ids[v], s)], schema=schema)

        return vectors.mapInArrow(run, found_sql)

    for i in range(blocks):
        block = spark.sparkContext.broadcast(prepare(asked.where(own_block == i).toArrow()))
        write_table(search(block), f"{path}/block={i}")
        block.destroy()
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(found_sql).parquet(f"{path}/*").distinct()
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def narrowed(asked: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """``asked`` with bands that start at the last of ``k`` scores ``found`` in them."""
    last = found.where(F.col("rank") == k).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("positive_id", "score"))).alias("last"))
    return asked.join(last, "vec_id", "left").withColumn("bands", F.transform("bands", lambda b: b.withField(
        "low", F.greatest(b["low"], F.col("last")[b["positive_id"]])))).drop("last")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """The ``negatives`` best vectors of another label for each anchor and each of its positives.

    Both tables have ``vec_id``, ``label`` and ``embedding``.  Components become whole numbers,
    rounded down after multiplication with ``scale`` and kept within ``LARGEST``.  A score is the
    inner product with the anchor; of equal scores the smaller id comes first.  An anchor's
    positives are the ``positives`` best vectors of its label.  A negative's score lies between
    ``low`` and ``high`` percent of the positive's, ends included.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows with a null id, label or vector, an empty vector, or null or
    non-finite components take no part, and only vectors of equal length are compared.
    Repeated rows count once; rows with equal ids must be equal.  Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(finite & (F.size("embedding") > 0)).select(
            F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")).dropna()

    def best(asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        asked = write_table(asked, run_dir(spark, "anchors-with-bands"))
        bounded = write_table(narrowed(asked, best_in_bands(asked, anchors, k, same_label, scale), k), run_dir(spark, "anchors-with-bands"))
        return best_in_bands(bounded, vectors, k, same_label, scale)

    vectors, anchors = usable(vectors), write_table(usable(anchors).dropDuplicates(["vec_id"]), run_dir(spark, "anchors"))
    everything = F.array(F.struct(F.lit(0), F.lit(0), F.lit(-NO_LIMIT), F.lit(NO_LIMIT))).cast(BANDS)
    near = best(anchors.withColumn("bands", everything), positives, same_label=True)
    # The whole numbers between two shares of a score; none if it is negative.
    edge = F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                    F.expr(f"({low} * score + pmod(-{low} * score, 100)) div 100"), F.expr(f"({high} * score - pmod({high} * score, 100)) div 100"))
    bands = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(edge).cast(BANDS).alias("bands"))
    return best(anchors.join(bands, "vec_id"), negatives, same_label=False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth of the ``embeddings``; every seventh row is given the next label, as a wrong one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").withColumn("label", label)
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
