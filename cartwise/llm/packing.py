"""Packs tokenized documents into training sequences of a fixed length with hardly any padding.

Each window is filled by minimum bin slack: it takes the longest remaining piece,
then the set of other pieces whose lengths come closest to the space left.  The
reachable sums are the set bits of one integer, so a length joins all sums so far
in one shift.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.tokens import default_tokenizer, encoded_documents

WINDOW = 2048
#: Tokens that wait in a task for a fitting window before windows are filled.
WAITING_TOKENS = 8_000_000
#: Bytes of ids in one Arrow batch of results.
BATCH_BYTES = 8_000_000

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
PIECES_SQL = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def closest_lengths(counts: dict[int, int], space: int) -> dict[int, int]:
    """How many pieces of each length sum up closest to ``space`` without passing it.

    ``counts`` holds the available pieces per length.  Lengths join from long to
    short, in chunks of 1, 2, 4, ... copies, until ``space`` itself is reachable or
    all have joined; then the sums before each chunk tell which chunks were taken.
    """
    sums, full, steps = 1, (1 << (space + 1)) - 1, []
    for length in sorted((n for n in counts if n <= space), reverse=True):
        left, copies = min(counts[length], space // length), 1
        while left and not sums >> space & 1:
            copies = min(copies, left)
            steps.append((sums, length, copies))
            sums |= sums << length * copies & full
            left, copies = left - copies, copies * 2
        if sums >> space & 1:
            break
    rest, taken = sums.bit_length() - 1, defaultdict(int)
    for before, length, copies in reversed(steps):
        if not before >> rest & 1:
            taken[length] += copies
            rest -= length * copies
    return dict(taken)


class Packer:
    """Places pieces of documents into windows, holding back a bounded number of tokens."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.pool: dict[int, deque] = defaultdict(deque)
        self.tokens = 0

    def add(self, doc_id: int, ids: bytes) -> Iterator[tuple]:
        """Take a document; parts as long as a window get their own sequence at once."""
        total = len(ids) // 4
        whole = total - total % self.window
        for start in range(0, whole, self.window):
            yield self._placed((doc_id, start, ids[4 * start:4 * (start + self.window)], total), 0)
            self.sequence += 1
        if whole < total:
            self._wait((doc_id, whole, ids[4 * whole:], total))

    def _wait(self, piece: tuple) -> None:
        self.pool[len(piece[2]) // 4].append(piece)
        self.tokens += len(piece[2]) // 4

    def _take(self, length: int) -> tuple:
        piece = self.pool[length].popleft()
        if not self.pool[length]:
            del self.pool[length]
        self.tokens -= length
        return piece

    def _placed(self, piece: tuple, offset: int) -> tuple:
        doc_id, start, ids, total = piece
        return doc_id, start, len(ids) // 4, ids, total, self.sequence, offset

    def pack(self, keep: int = 0) -> Iterator[tuple]:
        """Fill windows while more than ``keep`` tokens wait.

        If no set of pieces closes a window, one waiting piece is cut to fill it, so
        only the last window of all can hold padding.
        """
        while self.tokens > keep:
            longest = max(self.pool)
            chosen = [self._take(longest)]
            counts = {n: len(pieces) for n, pieces in self.pool.items()}
            for length, times in closest_lengths(counts, self.window - longest).items():
                chosen += [self._take(length) for _ in range(times)]
            space = self.window - sum(len(p[2]) // 4 for p in chosen)
            if space and self.pool:
                doc_id, start, ids, total = self._take(max(self.pool))
                chosen.append((doc_id, start, ids[:4 * space], total))
                self._wait((doc_id, start + space, ids[4 * space:], total))
            offset = 0
            for piece in chosen:
                yield self._placed(piece, offset)
                offset += len(piece[2]) // 4
            self.sequence += 1


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 1) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and place every token in one sequence.

    One row per piece of a document: ``start`` counts the document's tokens before
    it, ``ids`` holds its ids as little-endian unsigned 32-bit integers,
    ``sequence_id`` and ``offset`` tell its place.  Each document ends with
    ``end_id``, so a null or empty text has one token.  Repeated rows are separate
    documents; other columns are ignored; an empty table gives no rows.

    Each task packs its own documents: nothing is shuffled, and at most one window
    per task has padding.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() << 32)

        def pieces() -> Iterator[tuple]:
            for doc_id, ids in encoded_documents(batches, tokenizer, end_id):
                yield from packer.add(doc_id, ids)
                if packer.tokens > WAITING_TOKENS:
                    yield from packer.pack(keep=WAITING_TOKENS // 2)
            yield from packer.pack()

        rows, size = [], 0
        for row in pieces():
            rows.append(row)
            size += len(row[3]) + 50
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES_SQL)


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of ``documents`` in sequences of 2048 tokens, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer or default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
