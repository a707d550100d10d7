"""Compressed token files: whole texts as ids, entropy-coded, in ascending document order.

A file set is a Parquet table with one row per segment of some four million
tokens.  A segment counts its own ids once, and this static frequency table is
shared by all its blocks.  Blocks are coded by a range asymmetric numeral system
with interleaved states: each state codes every ``lanes``-th token of its block.
A block's checkpoint holds its start in the payload, its token count and a
checksum; its first states stand before its words.  So any block can be decoded
alone, and numpy decodes all blocks of a segment side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.tokens import default_tokenizer, encoded_documents
from cartwise.session import run_dir

SEGMENT_TOKENS = 4_000_000
BLOCK_TOKENS = 65_536
#: Starts of up to so many segments are sent to all tasks that read.
SENT_SEGMENTS = 100_000
LANES = 32
#: Frequencies of a segment sum up to 2 to this power, or a higher one if it has very many distinct ids.
PRECISION = 18
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)

SEGMENTS = pa.schema([
    ("part", pa.int64()), ("segment", pa.int64()), ("tokens", pa.int64()), ("lanes", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("symbols", pa.binary()), ("frequencies", pa.binary()),
    ("blocks", pa.list_(pa.struct([("start", pa.int64()), ("tokens", pa.int64()), ("crc32", pa.int64())]))),
    ("payload", pa.binary()),
])
SEGMENTS_SQL = (
    "part long, segment long, tokens long, lanes int, doc_ids array<long>, doc_tokens array<long>, symbols binary, "
    "frequencies binary, blocks array<struct<start: long, tokens: long, crc32: long>>, payload binary")
DOCUMENTS = pa.schema([
    ("part", pa.int64()), ("segment", pa.int64()), ("doc_id", pa.int64()), ("before", pa.int64()),
    ("n_tokens", pa.int64()), ("ids", pa.binary()),
])
DOCUMENTS_SQL = "part long, segment long, doc_id long, before long, n_tokens long, ids binary"


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Whole numbers of at least 1 in proportion to ``counts`` that sum up to a power of 2."""
    total = 1 << max(PRECISION, len(counts).bit_length() + 2)
    freq = np.maximum(1, counts * (total - len(counts)) // counts.sum())
    freq[np.argmax(freq)] += total - freq.sum()
    return freq.astype(np.uint64)


def encode_segment(ids: np.ndarray, lanes: int = LANES, block_tokens: int = BLOCK_TOKENS) -> dict:
    """Frequency table, block checkpoints and payload of some ids."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts, rank = counts[symbols], np.zeros(len(counts), dtype=np.int32)
    rank[symbols] = np.arange(len(symbols))
    freq = scaled_frequencies(counts)
    precision = int(freq.sum()).bit_length() - 1
    below = np.cumsum(freq) - freq
    n_blocks = -(-len(ids) // block_tokens)
    steps = -(-len(ids) // (n_blocks * lanes))
    grid = np.full(n_blocks * steps * lanes, np.argmax(counts), dtype=np.int32)  # padded with the commonest id
    grid[:len(ids)] = rank[ids]
    grid = grid.reshape(n_blocks, steps, lanes)
    state = np.full((n_blocks, lanes), LOW, dtype=np.uint64)
    words = np.zeros(grid.shape, dtype="<u4")
    written = np.zeros(grid.shape, dtype=bool)
    limit, shift = freq << np.uint64(63 - precision), np.uint64(precision)
    for t in range(steps - 1, -1, -1):
        s = grid[:, t]
        f = freq[s]
        out = state >= limit[s]
        words[:, t] = state & np.uint64(0xFFFFFFFF)
        written[:, t] = out
        state = np.where(out, state >> WORD, state)
        quotient = state // f
        state = (quotient << shift) + state - quotient * f + below[s]
    payload, blocks, at = [], [], 0
    for b in range(n_blocks):
        own = ids[b * steps * lanes:(b + 1) * steps * lanes]
        raw = state[b].astype("<u8").tobytes() + words[b][written[b]].tobytes()
        blocks.append({"start": at, "tokens": len(own), "crc32": zlib.crc32(own.astype("<u4").tobytes())})
        payload.append(raw)
        at += len(raw)
    return {"tokens": len(ids), "lanes": lanes, "symbols": symbols.astype("<u4").tobytes(),
            "frequencies": freq.astype("<u4").tobytes(), "blocks": blocks, "payload": b"".join(payload)}


def decode_segment(segment: dict) -> np.ndarray:
    """The ids of a segment; raises ``ValueError`` when a block doesn't match its checksum."""
    symbols = np.frombuffer(segment["symbols"], "<u4")
    freq = np.frombuffer(segment["frequencies"], "<u4").astype(np.uint64)
    below = np.cumsum(freq) - freq
    blocks, lanes = segment["blocks"], segment["lanes"]
    starts = np.array([b["start"] for b in blocks])
    steps = -(-max(b["tokens"] for b in blocks) // lanes)
    words = np.frombuffer(segment["payload"], "<u4").astype(np.uint64)
    words = np.append(words, np.uint64(0))
    first = starts[:, None] // 4 + 2 * np.arange(lanes)
    state = words[first] | words[first + 1] << WORD
    at = starts // 4 + 2 * lanes
    slot_symbol = np.repeat(np.arange(len(symbols), dtype=np.uint32), freq.astype(np.int64))
    out = np.empty((len(blocks), steps, lanes), dtype=np.uint32)
    mask, shift = np.uint64(len(slot_symbol) - 1), np.uint64(len(slot_symbol).bit_length() - 1)
    for t in range(steps):
        slot = state & mask
        found = slot_symbol[slot]
        out[:, t] = found
        state = freq[found] * (state >> shift) + slot - below[found]
        more = state < LOW
        rank = np.cumsum(more, axis=1)
        nxt = words[np.where(more, at[:, None] + rank - 1, -1)]
        state = np.where(more, state << WORD | nxt, state)
        at = at + rank[:, -1]
    parts = [symbols[out[b].ravel()[:block["tokens"]]] for b, block in enumerate(blocks)]
    for b, (own, block) in enumerate(zip(parts, blocks)):
        if zlib.crc32(own.astype("<u4").tobytes()) != block["crc32"]:
            raise ValueError(f"block {b} is damaged")
    return np.concatenate(parts)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) to ``path``, ordered by ``doc_id``.

    A null text is an empty one, and every document ends with ``end_id``.  Repeated
    ids are neighbours; other columns are ignored; an empty table gives an empty
    file set.  A document longer than a segment gets a segment of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, held, tokens = TaskContext.get().partitionId(), 0, [], 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(raw for _, raw in held), "<u4")
            row = {"part": part, "segment": segment, "doc_ids": [d for d, _ in held],
                   "doc_tokens": [len(raw) // 4 for _, raw in held], **encode_segment(ids)}
            return pa.RecordBatch.from_pylist([row], schema=SEGMENTS)

        for doc_id, raw in encoded_documents(batches, tokenizer, end_id):
            if held and tokens + len(raw) // 4 > SEGMENT_TOKENS:
                yield flush()
                segment, held, tokens = segment + 1, [], 0
            held.append((doc_id, raw))
            tokens += len(raw) // 4
        if held:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SEGMENTS_SQL).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                raw = decode_segment(row).astype("<u4").tobytes()
                ends = np.cumsum(row["doc_tokens"])
                before = ends - row["doc_tokens"]
                n = len(ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * n, pa.int64()), pa.array([row["segment"]] * n, pa.int64()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(before, pa.int64()),
                    pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([raw[4 * a:4 * b] for a, b in zip(before, ends)], pa.binary()),
                ], schema=DOCUMENTS)

    files = spark.read.parquet(path)
    in_part = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    by_part = files.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = by_part.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"))
    segments = files.select("part", "segment", F.coalesce(F.sum("tokens").over(in_part), F.lit(0)).alias("in_part"))
    starts = segments.join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("in_part")).alias("base"))
    if files.count() <= SENT_SEGMENTS:  # else Spark chooses how to join
        starts = F.broadcast(starts)
    return files.mapInArrow(run, DOCUMENTS_SQL).join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_file_index(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``documents``, read them back and list each document's place and checksum."""
    path = run_dir(spark, "token-files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, path, tokenizer or default_tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
