"""Removes byte strings of a given length that occur more than once in a corpus.

All positions of a corpus would be a suffix array many times its size.  So windows
of that length first meet in buckets: each window belongs to the smallest-hashed
q-gram inside it, and equal windows have the same one at the same place.  Windows
in a row that share it are a run.  Runs that are equal as a whole need no further
look, and a q-gram with a single run can't hold a repeat.

Only runs that differ but share their q-gram are read again.  Their suffixes are
sorted by bucket-pointer refinement: buckets of equal first bytes are split by the
buckets of the suffixes that start where the compared bytes end.  Each pass uses the
pointers that the last one left, so the depth doubles until it is the window's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.skew import join_counted
from cartwise.session import run_dir
from cartwise.sources.sinks import write_table

#: Bytes of the q-grams that windows meet by, at most.
GRAM = 128
#: Bytes of text whose windows are looked at together.
SLICE_BYTES = 1 << 20
#: Bytes of runs whose suffixes are sorted together, on average.
GROUP_BYTES = 2_000_000
#: Different runs of one q-gram from which on single windows are counted instead of sorting the runs in one task.
CROWD = 10_000

PLACE_BITS = np.uint64(26)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each position on, by joining the hashes of two halves."""
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    done = 1
    while done < width:
        step = min(done, width - done)
        later = h[step:] ^ (h[step:] >> np.uint64(31))
        h = h[:len(later)] * np.uint64(0xBF58476D1CE4E5B9) + later * np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(32)
        done += step
    return h


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def window_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, place of the shared q-gram and its hash, for each run in texts laid end to end.

    ``ends`` holds the end of each text; all are at least ``length`` long.
    """
    gram = min(GRAM, (length + 1) // 2)
    hashes = window_hashes(data, gram)
    # The place in the low bits makes the first of equal q-grams the smallest.
    ranked = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    place = (smallest_within(ranked, length - gram + 1) & np.uint64((1 << 26) - 1)).astype(np.int64)
    for end in ends[:-1]:
        place[end - length + 1:end] = -1
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    windows = np.diff(np.append(first, len(place)))
    within = place[first] >= 0
    first, windows = first[within], windows[within]
    return first, windows, place[first], hashes[place[first]]


def find_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of each text: their document, first window, number of windows, q-gram and a hash of all their bytes."""
    schema = pa.schema([("row", pa.int64()), ("check", pa.int64()), ("start", pa.int64()), ("windows", pa.int32()),
                        ("gram", pa.int64()), ("run", pa.int64())])

    def look(pieces: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        raw = b"".join(p[3] for p in pieces)
        ends = np.cumsum([len(p[3]) for p in pieces])
        first, windows, place, grams = window_runs(np.frombuffer(raw, np.uint8), ends, length)
        owner = np.searchsorted(ends, first, side="right")
        at = np.array([p[2] for p in pieces]) - np.append(0, ends[:-1])
        whole = [xxhash.xxh3_64_intdigest(raw[a:b], c) for a, b, c in
                 zip(first.tolist(), (first + windows + length - 1).tolist(), (place - first).tolist())]
        return pa.RecordBatch.from_arrays([
            pa.array(np.array([p[0] for p in pieces])[owner]), pa.array(np.array([p[1] for p in pieces])[owner]), pa.array(first + at[owner]),
            pa.array(windows.astype(np.int32)), pa.array(grams.view(np.int64)), pa.array(np.array(whole, np.uint64).view(np.int64))], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, size = [], 0
        for batch in batches:
            for row, check, text in zip(batch.column("row").to_pylist(), batch.column("check").to_pylist(), batch.column("text")):
                data = text.as_buffer() if text.is_valid else b""
                for start in range(0, len(data) - length + 1, SLICE_BYTES):  # pieces of a long text overlap by all but one byte of a window
                    pieces.append((row, check, start, bytes(data[start:start + SLICE_BYTES + length - 1])))
                    size += len(pieces[-1][3])
                    if size >= SLICE_BYTES:
                        yield look(pieces)
                        pieces, size = [], 0
        if pieces:
            yield look(pieces)

    return docs.select("row", "check", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "row long, check long, start long, windows int, gram long, run long")


def read_runs(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` runs with their bytes."""
    schema = pa.schema([("row", pa.int64()), ("check", pa.int64()), ("start", pa.int64()), ("windows", pa.int32()),
                        ("gram", pa.int64()), ("runs", pa.int64()), ("data", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, check, text, own in zip(*(batch.column(n) for n in ("row", "check", "text", "own"))):
                data = text.as_buffer()
                rows += [{"row": row.as_py(), "check": check.as_py(), **r, "data": bytes(data[r["start"]:r["start"] + r["windows"] + length - 1])}
                         for r in own.as_py()]
            for i in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_pylist(rows[i:i + 10_000], schema=schema)

    per_doc = wanted.groupBy("row", "check").agg(F.collect_list(F.struct("start", "windows", "gram", "runs")).alias("own"))
    return docs.join(per_doc, ["row", "check"]).select("row", "check", F.col("text").cast("binary").alias("text"), "own").mapInArrow(
        run, "row long, check long, start long, windows int, gram long, runs long, data binary")


def sorted_buckets(data: np.ndarray, depth: int) -> np.ndarray:
    """For each position its bucket: positions have the same one if and only if the next ``depth`` bytes are equal.

    A bucket is named by its place in the order of suffixes.  Past the end of
    ``data`` follow zeros.
    """

    def pointers(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return order, first, np.diff(np.append(first, len(keys)))

    done = min(8, depth)
    padded = np.append(data, np.zeros(done, np.uint8)).astype(np.uint64)
    keys = np.zeros(len(data), np.uint64)
    for i in range(done):
        keys = keys << np.uint64(8) | padded[i:i + len(data)]
    order, first, sizes = pointers(keys)
    bucket = np.empty(len(data), np.int64)
    bucket[order] = np.repeat(first, sizes)
    open_ = order[np.repeat(sizes > 1, sizes)]
    while done < depth and len(open_):
        step = min(done, depth - done)
        later = open_ + step
        beyond = later >= len(data)
        later = bucket[np.where(beyond, 0, later)] + 1
        later[beyond] = 0
        own = bucket[open_]
        order, first, sizes = pointers((own << 31 | later).view(np.uint64))
        own = own[order]
        # A part's place is that of its old bucket plus the members before it.
        old = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        before = first - old[np.searchsorted(old, first, side="right") - 1]
        bucket[open_[order]] = np.repeat(own[first] + before, sizes)
        open_ = open_[order][np.repeat(sizes > 1, sizes)]
        done += step
    return bucket


def spans_of(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of set flags; a new stretch starts at ``breaks``."""
    before = np.append(False, flags[:-1])
    before[breaks] = False
    first = np.flatnonzero(flags & ~before)
    after = np.append(flags[1:], False)
    after[breaks[1:] - 1] = False
    return first, np.flatnonzero(flags & ~after)


def sort_runs(runs: DataFrame, length: int, groups: int) -> DataFrame:
    """``row``, ``check``, ``start`` and ``end`` of the bytes that windows found in two of the ``runs`` cover."""
    schema = pa.schema([("row", pa.int64()), ("check", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        pieces, windows = table.column("data").to_pylist(), table.column("windows").to_numpy().astype(np.int64)
        sizes = windows + length - 1
        bucket = sorted_buckets(np.frombuffer(b"".join(pieces), np.uint8), length)
        owner = np.repeat(np.arange(len(pieces)), windows)
        breaks = np.cumsum(windows) - windows
        within = np.arange(len(owner)) - breaks[owner]
        own = bucket[(np.cumsum(sizes) - sizes)[owner] + within]
        first, last = spans_of(np.bincount(own)[own] > 1, breaks)
        start = table.column("start").to_numpy()[owner[first]]
        return pa.table([table.column("row").take(pa.array(owner[first])), table.column("check").take(pa.array(owner[first])),
                         pa.array(start + within[first]), pa.array(start + within[last] + length)], schema=schema)

    return runs.groupBy(F.pmod(F.xxhash64("gram"), F.lit(groups))).applyInArrow(run, "row long, check long, start long, end long")


def count_windows(runs: DataFrame, length: int) -> DataFrame:
    """The same as ``sort_runs`` by counting a hash of each window, for q-grams with more runs than a task should hold."""
    schema = pa.schema([("row", pa.int64()), ("check", pa.int64()), ("start", pa.int64()), ("gram", pa.int64()), ("window", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1_000):
                part = batch.slice(i, 1_000)
                hashes = [window_hashes(np.frombuffer(d, np.uint8), length).view(np.int64) for d in part.column("data").to_pylist()]
                counts = np.array([len(h) for h in hashes])
                owner = pa.array(np.repeat(np.arange(len(counts)), counts))
                within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pa.RecordBatch.from_arrays([
                    part.column("row").take(owner), part.column("check").take(owner), pa.array(part.column("start").take(owner).to_numpy() + within),
                    part.column("gram").take(owner), pa.array(np.concatenate(hashes))], schema=schema)

    windows = write_table(runs.select("row", "check", "start", "gram", "data").mapInArrow(
        run, "row long, check long, start long, gram long, window long"), run_dir(runs.sparkSession, "crowded-windows"))
    counts = windows.groupBy("gram", "window").agg(F.count("*").alias("copies")).where("copies > 1")
    return join_counted(windows, counts, ["gram", "window"], "copies", windows.count()).select(
        "row", "check", "start", (F.col("start") + length).alias("end"))


def cut(docs: DataFrame) -> DataFrame:
    """Join the spans of each text (null: none) and cut them out."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("repeats", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("kept", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats, kept = [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = text.as_buffer() if text.is_valid else b""
                joined, rest, at = [], [], 0
                for s in sorted(spans.as_py() or (), key=lambda s: s["start"]):
                    if joined and s["start"] <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], s["end"])
                    else:
                        joined.append(s)
                for s in joined:
                    rest.append(bytes(data[at:s["start"]]))
                    at = s["end"]
                repeats.append(joined)
                kept.append(b"".join([*rest, bytes(data[at:])]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(repeats, schema.field("repeats").type),
                                              pa.array(kept, pa.binary())], schema=schema)

    return docs.select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, text string, repeats array<struct<start: long, end: long>>, kept binary")


def without_repeats(docs: DataFrame, length: int = 400, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``text``, ``repeats`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    A byte of a text's UTF-8 form is repeated if a string of ``length`` bytes that
    covers it also starts anywhere else, in the same text or another.  ``repeats``
    holds the stretches of such bytes (``start``, and ``end`` behind the last byte), and
    ``kept`` the other bytes in one; a cut may fall inside a character.  Null texts count
    as empty, and texts shorter than ``length`` are kept whole.  Rows that are equal,
    even in ``doc_id``, are copies of each other like any others; null ids stay
    null.  Other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    # Two hashes name a row, as ids may be null or repeated.
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row"), F.xxhash64("text", "doc_id").alias("check"))
    runs = write_table(find_runs(docs, length), run_dir(spark, "window-runs"))
    different = write_table(
        runs.groupBy("gram", "run").agg(F.count("*").alias("copies"), F.min(F.struct("row", "check", "start", "windows")).alias("first")),
        run_dir(spark, "different-runs"))
    n_runs, n_different = runs.count(), different.count()
    copied = join_counted(runs, different.where("copies > 1").select("gram", "run", "copies"), ["gram", "run"], "copies", n_runs) \
        .select("row", "check", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    shared = different.groupBy("gram").agg(F.count("*").alias("runs")).where("runs > 1")
    unclear = write_table(join_counted(different, shared, ["gram"], "runs", n_different).select("first.*", "gram", "runs"), run_dir(spark, "unclear-runs"))
    size = unclear.agg(F.sum(F.col("windows") + length - 1), F.max("runs")).first()
    spans = copied
    if size[0]:
        groups = size[0] // GROUP_BYTES + 1
        spans = spans.unionByName(sort_runs(read_runs(docs, unclear.where(F.col("runs") < crowd), length), length, groups))
        if size[1] >= crowd:
            spans = spans.unionByName(count_windows(read_runs(docs, unclear.where(F.col("runs") >= crowd), length), length))
    per_doc = spans.groupBy("row", "check").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return cut(docs.join(per_doc, ["row", "check"], "left"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents`` without strings of 400 bytes that occur twice."""
    docs = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    n_bytes = F.length(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.length("kept")).alias("n_removed"),
                       F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
