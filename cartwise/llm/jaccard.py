"""Documents that share most of their word n-grams, found by a size-aware similarity join.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Sets that link must share a shingle among their rarest few, so those
are their keys.  Small sets are light: their keys are pairs of such shingles,
which few other sets share.  Large sets are heavy: each such shingle is a key of
its own, whose inverted list is scanned.  The boundary is the size up to which
making the pairs costs less than scanning the lists.

Sets that share a list are compared in blocks of bounded size: a task counts the
shingles that each set shares with the others and returns only links that span
components, never all pairs.  Before that, small sketches drop the sets that can't
link with any other of their list, so that few texts have to travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.skew import join_counted, sent_if_few
from cartwise.session import run_dir
from cartwise.sources.sinks import write_table

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Shingles known as frequent, at most; the others count as rare.  Only the order of keys depends on it.
FREQUENT = 1 << 18
#: Sets of one task that must share a shingle before it is reported as frequent.
SHARED_IN_TASK = 4
#: Cost of comparing a set with another one on its list, when moving the set to the list costs 1.
COMPARE_COST = 0.02
#: Shingles in a block of sets that are compared with another block.
BLOCK_SHINGLES = 2_000_000
#: Pairs of sketches compared at a time.
COMPARED = 2_000_000
#: Documents whose words are hashed at a time, by bytes of text.
SLICE_BYTES = 4_000_000


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order is as good as random."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(29))) * MIX
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of the ``width``-word shingles of each text.

    Words are runs without ASCII blanks, and A-Z are lower-cased.  A text with fewer
    words has one shingle, all of it; a null text, or one without words, has none.
    """
    out: list[np.ndarray] = []
    held: list[list[bytes]] = []
    size = 0

    def flush() -> None:
        words = np.array([w for ws in held for w in ws], dtype=object)
        hashes = pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)
        at = 0
        for ws in held:
            h = hashes[at:at + len(ws)]
            at += len(ws)
            n = max(len(ws) - width + 1, min(len(ws), 1))
            total = np.full(n, min(len(ws), width), dtype=np.uint64)
            for i in range(min(len(ws), width)):
                total = total * MIX + h[i:i + n]
            out.append(np.unique(mixed(total)))

    for text in texts:
        held.append(text.encode().lower().split() if text else [])
        size += len(text or "")
        if size > SLICE_BYTES:
            flush()
            held, size = [], 0
    flush()
    return out


def set_ids(sets: list[np.ndarray]) -> list[int]:
    """A 64-bit fingerprint of each whole set; equal sets have equal ones."""
    with np.errstate(over="ignore"):
        return [int((mixed(s + np.uint64(len(s))).sum(dtype=np.uint64) ^ mixed(s * MIX).sum(dtype=np.uint64)).astype(np.int64))
                for s in sets]


class Similarity:
    """A threshold in whole percent, and what it asks of two sets."""

    def __init__(self, percent: int):
        self.percent = percent

    def needed(self, size: int) -> int:
        """Shingles that a set of this size shares with any set it links with, at least."""
        return -(-self.percent * size // 100)

    def links(self, shared: int, a: int, b: int) -> bool:
        return 100 * shared >= self.percent * (a + b - shared)


def sketches(sets: list[np.ndarray]) -> list[bytes]:
    """A bit or two for each shingle, 512 at least: whether an even or odd number of shingles fall on each.

    Two sketches of one length differ in no more bits than their sets differ in shingles.
    """
    out = []
    for s in sets:
        power = max(9, (len(s) - 1).bit_length())
        bits = np.bincount((s >> np.uint64(64 - power)).astype(np.int64), minlength=1 << power) & 1
        out.append(np.packbits(bits.astype(bool)).tobytes())
    return out


def possible_partners(sketched: list[bytes], sizes: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Which of some sets may link with another one of them, by their sketches.

    A longer sketch is folded to the length of a shorter one, as neighbouring bits
    count shingles that would share a bit there.
    """
    lengths, near = np.array([len(s) for s in sketched]), np.zeros(len(sketched), dtype=bool)
    groups = {n: np.flatnonzero(lengths == n) for n in np.unique(lengths)}
    bits = {n: np.unpackbits(np.frombuffer(b"".join(sketched[i] for i in rows), np.uint8).reshape(len(rows), -1), axis=1)
            for n, rows in groups.items()}
    for short, rows in groups.items():
        for long, others in groups.items():
            if long < short or 100 * sizes[rows].max() < similarity.percent * sizes[others].min():
                continue
            folded = np.bitwise_xor.reduce(bits[long].reshape(len(others), 8 * short, -1), axis=2).astype(np.float32)
            ones, step = folded.sum(axis=1), max(1, COMPARED // len(others))
            for i in range(0, len(rows), step):
                part, own = rows[i:i + step], bits[short][i:i + step].astype(np.float32)
                differ = (own.sum(axis=1)[:, None] + ones - 2 * own @ folded.T).astype(np.int32)
                both = (sizes[part][:, None] + sizes[others]).astype(np.int32)
                most = np.minimum((both - differ) // 2, np.minimum(sizes[part][:, None], sizes[others]))
                possible = (100 * most >= similarity.percent * (both - most)) & (part[:, None] != others)
                near[part] |= possible.any(axis=1)
                near[others] |= possible.any(axis=0)
    return near


def light_boundary(list_length: float, similarity: Similarity) -> int:
    """The largest set size for which pairs of keys cost less than scanning lists of this mean length."""
    size = 0
    while size < 200:
        spare = size + 1 - similarity.needed(size + 1)
        if (spare + 2) * (spare + 1) / 2 > (spare + 1) * (1 + COMPARE_COST * list_length):
            break
        size += 1
    return size


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set's id, size and sketch; and, without a sketch, how many sets of a task share a shingle."""
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("id", pa.int64()), ("size", pa.int64()), ("sketch", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist(), width)
            ids = set_ids(sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(sketches(sets), pa.binary())], schema=schema)
            different = list(dict(zip(ids, sets)).values())
            found, counts = np.unique(np.concatenate(different), return_counts=True) if different else (np.zeros(0, np.uint64),) * 2
            often = counts >= SHARED_IN_TASK
            none = pa.nulls(int(often.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, pa.array(found[often].view(np.int64)), pa.array(counts[often].astype(np.int64)),
                                              pa.nulls(len(none), pa.binary())], schema=schema)

    return docs.select("doc_id", "row", "text").mapInArrow(run, "doc_id long, row long, id long, size long, sketch binary")


class RareFirst:
    """One order of all shingles: rare ones by hash, then the frequent ones by their count."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        order = np.argsort(shingles)
        self.shingles, self.counts = shingles[order], counts[order]

    def sort(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.shingles) or not len(shingles):
            return shingles
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return shingles[np.lexsort((shingles, np.where(self.shingles[at] == shingles, self.counts[at], 0)))]


def first_keys(docs: DataFrame, width: int, similarity: Similarity, order, boundary: int) -> DataFrame:
    """``id`` and ``key``: the lists on which each different set stands at first.

    This is the largest table of the join, so keys have 48 bits: a list that two keys share only costs a comparison.
    """
    schema = pa.schema([("id", pa.int64()), ("key", pa.int64())])

    def keys(shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        spare = size - similarity.needed(size)
        if not spare and not similarity.links(size, size, size + 1):  # links with equal sets only
            return np.zeros(0, np.uint64)
        ranked = order.value.sort(shingles)
        found = []
        # May link with heavy sets, or by a single shingle.
        if size > boundary or size >= similarity.needed(boundary + 1) or similarity.needed(size) == 1:
            found.append(ranked[:spare + 1])
        if 1 < size <= boundary:
            pairs = np.array(list(combinations(range(min(spare + 2, size)), 2)))
            a, b = ranked[pairs[:, 0]], ranked[pairs[:, 1]]
            found.append(mixed(np.minimum(a, b) * MIX + np.maximum(a, b)))
        return np.concatenate(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist(), width)
            different = dict(zip(set_ids(sets), sets))
            found = {i: keys(s) for i, s in different.items()}
            counts = [len(k) for k in found.values()]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.array(list(found), np.int64), counts)),
                pa.array((np.concatenate([np.zeros(0, np.uint64), *found.values()]) >> np.uint64(16)).view(np.int64))], schema=schema)

    return docs.select("text").mapInArrow(run, "id long, key long")


def list_members(keys: DataFrame) -> DataFrame:
    """``first`` and ``id``: the sets that share a list, named by the smallest id on it.

    Near copies share many lists, but mostly the same smallest id, so each of them
    is a member of few groups.  Lists with a single set are dropped.
    """
    on_list = Window.partitionBy("key")
    shared = keys.withColumn("first", F.min("id").over(on_list)).withColumn("last", F.max("id").over(on_list)).where("first < last")
    return shared.select("first", "id").distinct()


def of_like_size(members: DataFrame, similarity: Similarity) -> DataFrame:
    """The members (``first``, ``id``, ``size``) of whose group another one is near enough in size to link."""
    by_size = Window.partitionBy("first").orderBy("size")
    sized = members.withColumn("less", F.lag("size").over(by_size)).withColumn("more", F.lead("size").over(by_size))
    return sized.where((100 * F.col("less") >= similarity.percent * F.col("size")) | (100 * F.col("size") >= similarity.percent * F.col("more"))) \
        .select("first", "id", "size")


def in_blocks(members: DataFrame) -> DataFrame:
    """Split groups by the shingles they hold; ``one`` and ``other`` name the two blocks that meet in a task."""
    weight = members.groupBy("first").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return members.join(weight, "first").withColumn("own", own).select(
        "first", "id", "size", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met")).select(
        "first", "id", "size", F.least("own", "met").alias("one"), F.greatest("own", "met").alias("other"))


def with_partner(blocks: DataFrame, similarity: Similarity) -> DataFrame:
    """The members whose sketch leaves a link with another member possible (``first``, ``one``, ``other``, ``id``, ``row``)."""
    schema = pa.schema([("first", pa.int64()), ("one", pa.int32()), ("other", pa.int32()), ("id", pa.int64()), ("row", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        near = possible_partners(table.column("sketch").to_pylist(), table.column("size").to_numpy(), similarity)
        return table.select(schema.names).filter(pa.array(near))

    return blocks.groupBy("first", "one", "other").applyInArrow(run, "first long, one int, other int, id long, row long")


def links_within(sets: list[np.ndarray], similarity: Similarity) -> list[tuple[int, int]]:
    """Links that span the components of some sets, by scanning the inverted lists of each set's shingles."""
    sizes = np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    new = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    ends = np.append(new[1:], len(shingles))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.repeat(np.arange(len(new)), ends - new)  # the list of each shingle, in the order of the sets
    shared = ends - new > 1
    root, links = np.arange(len(sets)), []
    start = np.cumsum(sizes) - sizes
    for i in range(1, len(sets)):
        lists = place[start[i]:start[i] + sizes[i]]
        lists = lists[shared[lists]]
        if not len(lists):
            continue
        lengths = ends[lists] - new[lists]
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        counts = np.bincount(owner[np.repeat(new[lists], lengths) + within], minlength=i)[:i]
        for j in np.flatnonzero((counts > 0) & similarity.links(counts, sizes[i], sizes[:i])):
            if root[i] != root[j]:
                links.append((i, int(j)))
                root[root == root[i]] = root[j]
    return links


def find_links(blocks: DataFrame, width: int, similarity: Similarity) -> DataFrame:
    """Links (``a``, ``b``) between the sets of each pair of blocks (``id``, ``text``)."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        texts = dict(zip(table.column("id").to_pylist(), table.column("text")))  # repeated rows bring a set twice
        ids = list(texts)
        if len(ids) < 2:
            return schema.empty_table()
        links = links_within(shingle_sets([t.as_py() for t in texts.values()], width), similarity)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()),
                         "b": pa.array([ids[j] for _, j in links], pa.int64())}, schema=schema)

    return blocks.groupBy("first", "one", "other").applyInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own
    if there is none.  Equal sets always link, unless they are empty: null texts and
    texts without words stand alone.  Every row is a document of its own: ids may repeat,
    and one without an id links like any other.  Other columns are ignored; an empty
    table gives no rows.  Components are exact.
    """
    spark, similarity = docs.sparkSession, Similarity(percent)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row"))
    described = write_table(describe_sets(docs, width), run_dir(spark, "shingle-sets"))
    members = described.where("sketch is not null")
    frequent = described.where("sketch is null").groupBy("id").agg(F.sum("size").alias("sets"))
    often = frequent.orderBy(F.desc("sets"), "id").limit(FREQUENT).toPandas()
    order = spark.sparkContext.broadcast(RareFirst(often["id"].to_numpy(np.int64).view(np.uint64), often["sets"].to_numpy(np.int64)))
    total = members.agg(F.sum("size")).first()[0] or 1
    boundary = light_boundary(float((often["sets"].to_numpy(np.float64) ** 2).sum()) / total, similarity)

    classes = write_table(members.where("size > 0").groupBy("id").agg(
        F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.min("size").alias("size"), F.min("sketch").alias("sketch"),
        F.count("*").alias("copies")), run_dir(spark, "different-sets"))
    together = list_members(first_keys(docs, width, similarity, order, boundary)).join(classes.select("id", "size"), "id")
    together = write_table(of_like_size(together, similarity), run_dir(spark, "shared-lists"))
    near = write_table(with_partner(in_blocks(together).join(classes.drop("size"), "id"), similarity), run_dir(spark, "near-sets"))
    texts = docs.join(sent_if_few(near.select("row").distinct(), "near-rows"), "row", "left_semi")
    texts = texts.where("doc_id is not null").unionByName(texts.where("doc_id is null").dropDuplicates(["row"]))
    found = connected_components(find_links(near.join(texts, "row"), width, similarity)).withColumnRenamed("node", "id")
    smallest = found.join(classes, "id").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    # Most documents are alone: only copies and linked sets get a component other than their own id.
    linked = classes.join(found.join(smallest, "component"), "id", "left").where("copies > 1 or component is not null") \
        .select("id", "copies", F.coalesce("smallest", "doc_id").alias("component"))
    own = members.select("doc_id", "id", F.col("size").alias("n_shingles"))
    grouped = join_counted(own.where("n_shingles > 0"), linked, ["id"], "copies", members.count(), "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).unionByName(
        own.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share at least 85 % of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4, percent=85)
