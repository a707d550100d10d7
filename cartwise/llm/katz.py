"""Scores texts with a word language model that backs off from pairs of words to single words.

Counts are discounted by Good and Turing's estimate, and what the seen pairs of a
context lose goes to all other words in proportion to their own probability.

Texts are read and split once, into blocks of word numbers that are written as a table.
Blocks ask the count tables for their distinct words, then for their distinct pairs, so
a frequent word or pair travels once per block; answers keep the order of the questions.
Known words are numbered by falling frequency, which makes most numbers small and lets
every task derive a word's count from how many words have each count.  That list has at
most the square root of twice the number of tokens as entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.ranking import global_rank
from cartwise.session import run_dir
from cartwise.sources.sinks import write_table

#: Characters of text in one block of documents; a longer text is a block of its own.
BLOCK_CHARS = 12_000_000
#: Tokens for each partition of the count tables.
PART_TOKENS = 2_000_000
#: Counts above this are not discounted.
DISCOUNTED = 5
#: The pairs of so many most frequent words are spread over all partitions.
SPREAD = 1000

BLOCKS = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("lengths", pa.binary()),
                    ("tokens", pa.binary()), ("words", pa.binary()), ("seen", pa.binary()), ("n_train", pa.int64()), ("n_texts", pa.int64())])
BLOCKS_SQL = ("block long, doc_ids array<long>, held_out array<boolean>, lengths binary, tokens binary, words binary, seen binary, "
              "n_train long, n_texts long")
ASKED = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("seen", pa.binary())])
ASKED_SQL = "part int, block long, keys binary, seen binary"
ANSWERS = pa.schema([("block", pa.int64()), ("pairs", pa.bool_()), ("part", pa.int32()), ("found", pa.binary()), ("sums", pa.binary()),
                     ("context", pa.int64()), ("totals", pa.list_(pa.float64()))])
ANSWERS_SQL = "block long, pairs boolean, part int, found binary, sums binary, context long, totals array<double>"
SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
SCORES_SQL = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def pack(values: np.ndarray) -> bytes:
    """Eight-byte numbers, compressed with their first bytes together, then their second ones, and so on."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(raw: bytes, kind: type = np.int64) -> np.ndarray:
    flat = np.frombuffer(zstandard.ZstdDecompressor().decompress(raw), np.uint8)
    return np.ascontiguousarray(flat.reshape(8, -1).T).view(kind).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=0))


def unpack_sorted(raw: bytes) -> np.ndarray:
    return np.cumsum(unpack(raw))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.table([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def _joined(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.empty(0, np.int64)


def discounts(seen: dict[int, int]) -> np.ndarray:
    """The factor for each count up to 5, from how many n-grams have each count; count 0 gets 0."""
    out = np.ones(DISCOUNTED + 1)
    tail = (DISCOUNTED + 1) * seen.get(DISCOUNTED + 1, 0) / max(seen.get(1, 0), 1)
    for r in range(1, DISCOUNTED + 1):
        better = (r + 1) * seen.get(r + 1, 0) / (r * max(seen.get(r, 0), 1))
        found = (better - tail) / (1 - tail) if tail < 1 else 0
        out[r] = found if 0 < found < 1 else 1 - 0.5 / r  # too few n-grams for the estimate
    out[0] = 0
    return out


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED)], 1.0) * counts


def text_block(block: int, doc_ids: list, held_out: list, texts: list[str | None]) -> tuple:
    """One row of ``BLOCKS``: the tokens of all texts as positions in the sorted hashes of the block's distinct words."""
    words: list[bytes] = []
    lengths = np.empty(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        own = (text or "").encode().lower().split()
        own.append(b"")  # the end
        words += own
        lengths[i] = len(own)
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    hashes = (pd.util.hash_array(distinct, categorize=False) >> np.uint64(1)).astype(np.int64)
    order = np.argsort(hashes)
    position = np.empty_like(order)
    position[order] = np.arange(len(order))
    tokens, train = position[codes], np.repeat(~np.array(held_out, dtype=bool), lengths)
    seen = np.bincount(tokens[train], minlength=len(order))
    return (block, doc_ids, held_out, pack(lengths), pack(tokens), pack_sorted(hashes[order]), pack(seen), int(train.sum()),
            len(texts) - sum(held_out))


def text_blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """Split the texts of ``docs`` into words, a block of documents at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for at in range(batch.num_rows):
                row = tuple(batch.column(name)[at].as_py() for name in ("row", "doc_id", "held_out", "text"))
                rows.append(row)
                size += len(row[3] or "")
                if size >= block_chars:
                    yield from _table([block_of(rows)], BLOCKS).to_batches()
                    rows, size = [], 0
        if rows:
            yield from _table([block_of(rows)], BLOCKS).to_batches()

    def block_of(rows: list[tuple]) -> tuple:
        numbers, doc_ids, held_out, texts = map(list, zip(*rows))
        return text_block(numbers[0], doc_ids, held_out, texts)

    return docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(run, BLOCKS_SQL)


def ask_words(blocks: DataFrame, width: int) -> DataFrame:
    """The distinct words of each block, by ranges of hashes ``width`` wide."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, seen in zip(*(batch.column(c).to_pylist() for c in ("block", "words", "seen"))):
                yield from _table(questions(block, unpack_sorted(words), unpack(seen), lambda keys: keys // width), ASKED).to_batches()

    return blocks.select("block", "words", "seen").mapInArrow(run, ASKED_SQL)


def questions(block: int, keys: np.ndarray, seen: np.ndarray, part_of: Callable[[np.ndarray], np.ndarray]) -> list[tuple]:
    """Rows of ``ASKED``: the sorted ``keys`` of a block and their counts there, by partition."""
    part = part_of(keys)
    order = np.argsort(part, kind="stable")
    part, keys, seen = part[order], keys[order], seen[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    return [(int(part[a]), block, pack_sorted(keys[a:b]), pack(seen[a:b])) for a, b in zip(cuts, [*cuts[1:], len(part)])]


def count_words(asked: DataFrame) -> DataFrame:
    """``word``, ``seen``: how often each word occurs in training texts, where it does."""

    def run(table: pa.Table) -> pa.Table:
        words, owner = np.unique(_joined([unpack_sorted(k) for k in table.column("keys").to_pylist()]), return_inverse=True)
        seen = np.bincount(owner, _joined([unpack(s) for s in table.column("seen").to_pylist()]), len(words)).astype(np.int64)
        return pa.table({"word": words[seen > 0], "seen": seen[seen > 0]})

    return asked.groupBy("part").applyInArrow(run, "word long, seen long")


def number_words(asked: DataFrame, ranked: DataFrame, width: int, unknown: int) -> DataFrame:
    """To each block the numbers of its words, ``unknown`` for those that training texts lack."""

    def run(table: pa.Table, known: pa.Table) -> pa.Table:
        words, numbers = known.column("word").to_numpy(), known.column("number").to_numpy()
        order = np.argsort(words)
        words, numbers = np.append(words[order], -1), np.append(numbers[order], unknown)
        rows = []
        for part, block, keys in zip(*(table.column(c).to_pylist() for c in ("part", "block", "keys"))):
            own = unpack_sorted(keys)
            at = np.searchsorted(words[:-1], own)
            rows.append((block, False, part, pack(np.where(words[at] == own, numbers[at], unknown)), None, None, None))
        return _table(rows, ANSWERS)

    known = ranked.select("word", "number", F.expr(f"cast(word div {width} as int)").alias("part"))
    return asked.drop("seen").groupBy("part").cogroup(known.groupBy("part")).applyInArrow(run, ANSWERS_SQL)


class Words:
    """What tasks know of single words: counts by number, and the discounted probabilities of these."""

    def __init__(self, spectrum: list[tuple[int, int]], texts: int, frequent: int) -> None:
        """``spectrum``: how many words have each count; ``texts``: training texts, the count of the start of a text.

        The pairs of the ``frequent`` most frequent words are spread over all partitions.
        """
        spectrum = sorted(spectrum, reverse=True)
        self.counts = np.array([c for c, _ in spectrum] + [0], dtype=np.int64)
        self.last = np.cumsum(np.array([n for _, n in spectrum], dtype=np.int64))
        self.texts, self.frequent, self.types = texts, frequent, sum(n for _, n in spectrum)
        self.total = sum(c * n for c, n in spectrum)
        few = dict(spectrum)
        self.factors = discounts(few)
        lost = sum(r * few.get(r, 0) * (1 - self.factors[r]) for r in range(1, DISCOUNTED + 1))
        self.unseen = max(lost, 1.0) / (self.total + max(0.0, 1.0 - lost))  # probability of all words that training texts lack
        self.scale = (1 - self.unseen) / max(self.total - lost, 1e-300)
        self.base = self.types + 2  # numbers: 0 is the start of a text, then the words, then all unknown ones

    def seen(self, numbers: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.last, numbers)]

    def probability(self, numbers: np.ndarray) -> np.ndarray:
        seen = self.seen(numbers)
        return np.where(seen > 0, discounted(seen, self.factors) * self.scale, self.unseen)

    def spread(self, contexts: np.ndarray) -> np.ndarray:
        return (contexts <= self.frequent) | (contexts == self.base - 1)

    def part_of(self, pairs: np.ndarray, parts: int) -> np.ndarray:
        """The partition of each pair: by its context, and for frequent contexts by both words."""
        context, second = np.divmod(pairs, self.base)
        return (context + np.where(self.spread(context), second, 0)) % parts


def block_tokens(block: pa.Table, answers: list[tuple[int, bytes]], base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of a block, the pair that each token ends, and where each text starts."""
    numbers = _joined([unpack(found) for _, found in sorted(answers, key=lambda a: a[0])])
    own, lengths = numbers[unpack(block.column("tokens")[0].as_py())], unpack(block.column("lengths")[0].as_py())
    first = np.cumsum(lengths) - lengths
    before = np.roll(own, 1)
    before[first] = 0
    return own, before * base + own, first


def ask_pairs(blocks: DataFrame, numbered: DataFrame, model: Words, parts: int) -> DataFrame:
    """The distinct pairs of each block with their counts in training texts, by partition."""

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        own, pairs, first = block_tokens(block, list(zip(answers.column("part").to_pylist(), answers.column("found").to_pylist())), model.base)
        held_out = np.array(block.column("held_out")[0].as_py(), dtype=bool)
        train = np.repeat(~held_out, np.diff(first, append=len(own)))
        keys, owner = np.unique(pairs, return_inverse=True)
        return _table(questions(block.column("block")[0].as_py(), keys, np.bincount(owner[train], minlength=len(keys)),
                                lambda k: model.part_of(k, parts)), ASKED)

    return blocks.select("block", "held_out", "lengths", "tokens").groupBy("block").cogroup(
        numbered.select("block", "part", "found").groupBy("block")).applyInArrow(run, ASKED_SQL)


def count_pairs(asked: DataFrame, model: Words) -> DataFrame:
    """To each block the counts of its pairs, and for each of their contexts seven sums over its pairs in training texts.

    The sums are the numbers of pairs with counts 1 to 5, the total of higher counts, and
    the probability of all second words.  To no block (null) go the sums of contexts that
    are spread over partitions and, as context -1, how many pairs have counts 1 to 6, and more.
    """

    def run(table: pa.Table) -> pa.Table:
        asked_keys = [unpack_sorted(k) for k in table.column("keys").to_pylist()]
        pairs, owner = np.unique(_joined(asked_keys), return_inverse=True)
        seen = np.bincount(owner, _joined([unpack(s) for s in table.column("seen").to_pylist()]), len(pairs)).astype(np.int64)
        context, second = np.divmod(pairs, model.base)
        contexts, place = np.unique(context, return_inverse=True)
        known = seen > 0
        sums = np.stack([np.bincount(place[known], weights[known], len(contexts)) for weights in (
            *(seen == r for r in range(1, DISCOUNTED + 1)), np.where(seen > DISCOUNTED, seen, 0), model.probability(second))])
        rows = [(None, None, None, None, None, -1, np.bincount(np.minimum(seen, 7), minlength=8)[1:].astype(float).tolist())]
        rows += [(None, None, None, None, None, int(contexts[i]), sums[:, i].tolist()) for i in np.flatnonzero(contexts <= model.frequent)]
        starts = np.cumsum([0, *map(len, asked_keys)])
        for part, block, a, b in zip(table.column("part").to_pylist(), table.column("block").to_pylist(), starts, starts[1:]):
            own = owner[a:b]
            rows.append((block, True, part, pack(seen[own]), pack(sums[:, np.unique(place[own])].T), None, None))
        return _table(rows, ANSWERS)

    return asked.groupBy("part").applyInArrow(run, ANSWERS_SQL)


def score_blocks(blocks: DataFrame, answers: DataFrame, model: Words, parts: int, factors: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """Score the texts of each block; ``frequent`` has the sums of the contexts that are spread over partitions."""

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        rows = list(zip(*(found.column(c).to_pylist() for c in ("pairs", "part", "found", "sums"))))
        own, pairs, first = block_tokens(block, [(part, raw) for is_pair, part, raw, _ in rows if not is_pair], model.base)
        keys, owner = np.unique(pairs, return_inverse=True)
        part = model.part_of(keys, parts)
        order = np.argsort(part, kind="stable")
        context, second = np.divmod(keys[order], model.base)
        told = sorted((part, raw, sums) for is_pair, part, raw, sums in rows if is_pair)
        seen = _joined([unpack(raw) for _, raw, _ in told])
        sums = np.concatenate([unpack(raw, np.float64).reshape(-1, 7) for _, _, raw in told])
        new = (np.diff(context, prepend=-1) != 0) | (np.diff(part[order], prepend=-1) != 0)
        sums = sums[np.cumsum(new) - 1]
        sums[context <= model.frequent] = frequent[context[context <= model.frequent]]
        kept, covered = sums[:, :6] @ np.append(factors[1:] * np.arange(1, DISCOUNTED + 1), 1.0), sums[:, 6]
        before = np.maximum(np.where(context == 0, model.texts, model.seen(context)), 1)
        # A context whose pairs all occur often loses nothing; half an occurrence is taken off them for unseen words.
        share = np.minimum(1.0, (before - 0.5) / np.maximum(kept, 1e-300))
        backoff = (1 - share * kept / before) / (1 - covered)
        p = np.empty(len(keys))
        p[order] = np.log10(np.where(seen > 0, share * np.maximum(discounted(seen, factors), 1e-300) / before, backoff * model.probability(second)))
        alone = model.seen(own)
        lengths = np.diff(first, append=len(own))
        return pa.table([
            block.column("doc_ids")[0].values, block.column("held_out")[0].values, lengths, np.add.reduceat((alone > 0).astype(np.int64), first),
            np.full(len(first), model.total), np.add.reduceat(np.log10((alone + 1) / (model.total + model.types + 1)), first),
            np.add.reduceat(p[owner], first)], schema=SCORES)

    return blocks.select("block", "doc_ids", "held_out", "lengths", "tokens").groupBy("block").cogroup(
        answers.select("block", "pairs", "part", "found", "sums").groupBy("block")).applyInArrow(run, SCORES_SQL)


def katz_scores(docs: DataFrame, held_out: Column, block_chars: int = BLOCK_CHARS, part_tokens: int = PART_TOKENS,
                spread: int = SPREAD) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``) with a model of the rows for which ``held_out`` is not true.

    ``n_tokens`` counts words and one end per text, ``n_known`` those that occur in
    training texts, and ``train_tokens`` all tokens there.  ``base_score`` is the
    log10 probability by single words with one added to each count, ``score`` that
    of the backoff model.  Null and empty texts are an end alone.  Repeated rows are
    scored each; other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = write_table(text_blocks(docs, block_chars), run_dir(spark, "text-blocks"))
    size = blocks.agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.coalesce(F.sum("n_texts"), F.lit(0))).first()
    parts = 2 * max(1, ceil(size[0] / part_tokens))
    width = 2 ** 63 // parts + 1
    asked = ask_words(blocks, width)
    ranked = global_rank(count_words(asked), [F.desc("seen"), F.col("word")], "number")
    model = Words([tuple(r) for r in ranked.groupBy("seen").count().collect()], size[1], spread)
    numbered = write_table(number_words(asked, ranked, width, model.base - 1), run_dir(spark, "word-numbers"))
    counted = write_table(count_pairs(ask_pairs(blocks, numbered, model, parts), model), run_dir(spark, "pair-counts"))
    totals = {r[0]: np.array(r[1:]) for r in counted.where("block is null").groupBy("context").agg(
        *[F.sum(F.col("totals")[i]) for i in range(7)]).collect()}
    factors = discounts({i + 1: int(n) for i, n in enumerate(totals.get(-1, np.zeros(7)))})
    frequent = np.stack([totals.get(i, np.zeros(7)) for i in range(spread + 1)])
    return score_blocks(blocks, numbered.unionByName(counted.where("block is not null")), model, parts, factors, frequent)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every row of ``documents``; a seventh of them is kept from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return katz_scores(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
