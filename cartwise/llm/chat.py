"""Formats conversations for training, storing turns that conversations share at their start only once.

Conversations are sorted by their turns, which is a depth-first walk of the tree of
all conversations.  Each adds only the tokens behind the turns that it shares with
the one before, and says at which positions they stand and which earlier tokens of
the shard they attend to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.tokens import default_tokenizer, text_encoder
from cartwise.session import run_dir
from cartwise.sources.sinks import write_table

ROLE, TEXT, END = "[INST]", "[/INST]", "</s>"
CONTROL = re.compile(r"([<\[])(?=/?s>|/?INST\])")
TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)

#: Tokens of results that a task holds before it hands them on.
BATCH_TOKENS = 1_000_000

INTERVALS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
TREE = pa.schema([
    ("shard", pa.int64()), ("row", pa.int64()), ("conv_id", pa.int64()), ("start", pa.int64()), ("tokens", pa.list_(pa.int32())),
    ("position_ids", pa.list_(pa.int32())), ("attends", INTERVALS), ("loss", INTERVALS)])
TREE_SQL = ("shard long, row long, conv_id long, start long, tokens array<int>, position_ids array<int>, "
            "attends array<struct<start: long, length: long>>, loss array<struct<start: long, length: long>>")


def escape(text: str) -> str:
    """Break up control strings in a text with a backslash; a backslash is doubled."""
    return CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def _joined(intervals: list[tuple[int, int]]) -> list[dict]:
    """Intervals in order, with neighbours made one."""
    out: list[dict] = []
    for start, length in intervals:
        if out and out[-1]["start"] + out[-1]["length"] == start:
            out[-1]["length"] += length
        elif length:
            out.append({"start": start, "length": length})
    return out


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``tokens`` are those that no earlier conversation of the ``shard`` has at the same
    place, beginning at ``start`` of the shard's stream, with their ``position_ids``.
    ``attends`` has the stream's intervals that hold the conversation's earlier
    tokens, and ``loss`` those of the new tokens that are to be learned: all text of
    the assistant.  Null roles and texts are empty, null turns come first, and
    repeated turns are kept, in order of role and text.  A copy of a conversation
    has no tokens of its own.  An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, row, at = text_encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        path: list[tuple[tuple[str, str], int, int]] = []  # turn, start and length of the conversation before
        out, handed_on = [], 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), TREE)], schema=TREE)

        for batch in batches:
            for conv_id, said in zip(batch.column("conv_id"), batch.column("turns")):
                conv_id, said = conv_id.as_py(), [(t["role"], t["text"]) for t in said.as_py()]
                shared = 0
                while shared < min(len(path), len(said)) and path[shared][0] == said[shared]:
                    shared += 1
                del path[shared:]
                attends = _joined([(start, length) for _, start, length in path])
                position, start, tokens, loss = sum(length for _, _, length in path), at, [], []
                parts = [x for role, text in said[shared:] for x in (ROLE + escape(role) + TEXT, escape(text), END)]
                ids = [np.frombuffer(raw, "<u4") for raw in encoder.encode(parts)]
                for i, (role, text) in enumerate(said[shared:]):
                    head, body, end = ids[3 * i:3 * i + 3]
                    if role == "assistant":
                        loss.append((at + len(head), len(body)))
                    length = len(head) + len(body) + len(end)
                    path.append(((role, text), at, length))
                    tokens += [head, body, end]
                    at += length
                out.append((shard, row, conv_id, start, np.concatenate([np.zeros(0, np.uint32), *tokens]).astype(np.int32),
                            np.arange(position, position + at - start, dtype=np.int32), attends, _joined(loss)))
                row += 1
                if at - handed_on > BATCH_TOKENS:
                    yield rows()
                    out, handed_on = [], at
        if out:
            yield rows()

    said = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    conversations = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    walk = conversations.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    return walk.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id") \
        .select("conv_id", "turns").mapInArrow(run, TREE_SQL)


def read_conversations(tree: DataFrame, tokenizer: str) -> DataFrame:
    """The conversations of a formatted table: ``conv_id``, ``turns``, ``loss_text`` and ``formatted_chars``."""
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(turn)), ("loss_text", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = text_encoder(tokenizer), None
        held: list[tuple[int, np.ndarray, np.ndarray]] = []  # start, tokens and loss mask of what later rows may attend to

        def text(ids: np.ndarray) -> str:
            return encoder.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

        out, size = [], 0
        for batch in batches:
            for r in zip(*batch.columns):
                tokens = r[batch.schema.get_field_index("tokens")].values.to_numpy()
                r = {name: x.as_py() for name, x in zip(batch.schema.names, r) if name != "tokens"}
                if r["shard"] != shard:
                    shard, held = r["shard"], []
                mask = np.zeros(len(tokens), dtype=bool)
                for x in r["loss"]:
                    mask[x["start"] - r["start"]:x["start"] - r["start"] + x["length"]] = True
                kept = []
                for x in r["attends"]:
                    for start, ids, learned in held:
                        a, b = max(x["start"], start), min(x["start"] + x["length"], start + len(ids))
                        if a < b:
                            kept.append((a, ids[a - start:b - start], learned[a - start:b - start]))
                held = [*kept, (r["start"], tokens, mask)] if len(tokens) else kept
                ids = np.concatenate([np.zeros(0, np.int32), *(h[1] for h in held)])
                learned = np.concatenate([np.zeros(0, bool), *(h[2] for h in held)])
                whole = text(ids)
                turns = [{"role": unescape(a), "text": unescape(b)} for a, b in TURN.findall(whole)]
                out.append({"conv_id": r["conv_id"], "turns": turns, "loss_text": unescape(text(ids[learned])), "formatted_chars": len(whole)})
                size += len(ids)
                if size > BATCH_TOKENS:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema=schema)

    needed = tree.select("shard", "row", "conv_id", "start", "tokens", "attends", "loss")
    return needed.repartition("shard").sortWithinPartitions("shard", "row").mapInArrow(
        run, "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long")


def conversation_digests(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Format conversations, read them back and give checksums of their turns and of the text to be learned."""
    tokenizer = tokenizer or default_tokenizer()
    tree = write_table(format_conversations(turns, tokenizer), run_dir(turns.sparkSession, "conversations"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(tree, tokenizer).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
