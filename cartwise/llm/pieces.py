"""SentencePiece encoding and decoding of whole texts, sharing the work of common word beginnings.

A text is cut into marked words, each with the mark that stands for the space
before it.  The distinct words of a batch are sorted, which lays them out as a trie
in depth-first order: a word starts from the forward results of the prefix that it
shares with the word before.

For a unigram model the forward result of a prefix is its best score and last
piece.  A BPE model has no scores to add up; there the result is the one last piece
that the model's merges leave, found from pairs of pieces that merges keep apart.
Both give the ids that the sentencepiece library gives.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
#: Distinct words whose ids one Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
SLICE_CHARS = 8_000_000

_loaded: dict[str, PieceModel] = {}


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_model(path: str) -> PieceModel:
    """The model of this file, loaded once per Python worker."""
    if path not in _loaded:
        with open(path, "rb") as f:
            _loaded[path] = PieceModel(f.read())
    return _loaded[path]


def _message(data: bytes) -> dict[int, int | bytes]:
    """The last value of each field of a protocol-buffer message."""
    at, found = 0, {}

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            found[key >> 3] = number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            found[key >> 3], at = data[at:at + size], at + size
    return found


class PieceModel:
    """Pieces, scores and kind of a SentencePiece model, with forward passes over sorted words."""

    def __init__(self, proto: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=proto)
        spec = _message(proto)
        self.bpe = _message(spec[2]).get(3, 1) == 2
        self.plain = not _message(spec.get(3, b"")).get(2)  # no table of characters to normalise
        size = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(size)]
        self.ids = {name: i for i, (name, s) in enumerate(zip(names, special)) if not s}
        self.score = {name: self.library.get_score(i) for name, i in self.ids.items()}
        self.unknown, self.unknown_score = self.library.unk_id(), min(self.score.values()) - 10
        self.bytes = {int(name[3:-1], 16): i for i, name in enumerate(names) if self.library.is_byte(i)}
        raw = [bytes([int(n[3:-1], 16)]) if self.library.is_byte(i) else b"" if self.library.is_control(i)
               else " \u2047 ".encode() if self.library.is_unknown(i) else n.replace(MARK, " ").encode() for i, n in enumerate(names)]
        self.raw = pa.array(raw, pa.binary())
        #: Pieces that an encoding can hold; merges never leave the others.
        self.usable = {name for name in self.ids if not self.bpe or self.merge(name) == [name]}
        self.suffixes = {name[i:] for name in self.usable for i in range(len(name))}
        # Words can be encoded apart if no piece has a mark behind another character.
        self.by_word = self.plain and not any(MARK in name.lstrip(MARK) for name in self.ids)
        self.words: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """What the merges of a BPE model leave of a short string."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(pairs)
            if best == -np.inf:
                break
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, a: str, b: str) -> bool:
        found = self.apart.get((a, b))
        if found is None:
            if len(self.apart) > 4 * REMEMBERED_WORDS:
                self.apart.clear()
            found = self.apart[a, b] = self.merge(a + b) == [a, b]
        return found

    def _last_piece(self, word: str, end: int, last: list[str], best: list[float]) -> None:
        """Add the forward result of ``word[:end]`` to those of the shorter prefixes."""
        starts, start = [], end
        while start:
            start -= 1
            piece = word[start:end]
            if piece not in self.suffixes:
                break
            if piece in self.usable:
                starts.append(start)
        found, found_score = word[end - 1], best[end - 1] + self.unknown_score
        if self.bpe:
            for start in reversed(starts):
                piece = word[start:end]
                if not start or self._stay_apart(last[start], piece):
                    found = piece
                    break
        else:
            for start in starts:
                score = best[start] + self.score[word[start:end]]
                if score > found_score or start == end - 1:
                    found, found_score = word[start:end], score
        last.append(found)
        best.append(found_score)

    def learn(self, words: list[str]) -> None:
        """Encode new words in sorted order, each from the prefix it shares with the one before."""
        before, last, best = "", [""], [0.0]
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1:], best[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                self._last_piece(word, end, last, best)
            ids, end = [], len(word)
            while end:
                piece = last[end]
                end -= len(piece)
                if piece in self.ids:
                    ids.append(self.ids[piece])
                elif self.bytes:
                    ids.extend(self.bytes[b] for b in reversed(piece.encode()))
                elif not ids or ids[-1] != self.unknown:  # unknown characters in a row are one
                    ids.append(self.unknown)
            self.words[word] = np.array(ids[::-1], dtype="<i4").tobytes()
            before = word

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text is an empty one."""
        if not self.by_word:
            return [np.array(self.library.encode(t or ""), dtype=np.int32) for t in texts]
        out: list[np.ndarray] = []
        held: list[list[str]] = []
        size = 0

        def flush() -> None:
            new = set().union(*held) if held else set()
            if len(self.words) + len(new) > REMEMBERED_WORDS:
                self.words.clear()
            self.learn([w for w in new if w not in self.words])
            known = self.words.__getitem__
            out.extend(np.frombuffer(b"".join(map(known, words)), "<i4") for words in held)

        for text in texts:
            held.append(self._marked_words(text or ""))
            size += len(text or "")
            if size > SLICE_CHARS:
                flush()
                held, size = [], 0
        flush()
        return out

    @staticmethod
    def _marked_words(text: str) -> list[str]:
        """Words with their marks; marks in a row belong to the word behind them."""
        if not text:
            return []
        parts, words, marks = text.replace(MARK, " ").split(" "), [], ""
        for part in parts:
            marks += MARK
            if part:
                words.append(marks + part)
                marks = ""
        return [*words, marks] if marks else words

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The UTF-8 text of each list of ids, without the space that encoding puts in front; null ids give an empty text."""
        ids = pc.fill_null(ids, pa.scalar([], ids.type))
        pieces = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), self.raw.take(ids.flatten()))
        texts = pc.binary_join(pieces, b"")
        texts = pc.if_else(pc.starts_with(texts, pattern=b" "), pc.binary_slice(texts, 1, 2 ** 31 - 1), texts)
        try:
            texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that cut a character apart
            return pa.array([t.decode("utf-8", "replace").encode() for t in texts.to_pylist()], pa.binary())
        return texts


def encode_documents(docs: DataFrame, model: str, check: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of each row of ``docs`` (``doc_id``, ``text``).

    With ``check``, the ids are decoded again, and ``decoded_crc32`` is the checksum of
    the text that they give: that of ``text`` itself where nothing is lost.

    Null and empty texts have no ids.  Repeated rows are encoded each; other columns
    are ignored; an empty table gives no rows.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), *[("decoded_crc32", pa.int64())] * check])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = piece_model(model).encode(batch.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))
            sums = [pa.array([zlib.crc32(t.as_buffer()) for t in piece_model(model).decode(ids)], pa.int64())] if check else []
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, *sums], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>" + ", decoded_crc32 long" * check)


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` of each row of ``encoded`` (``doc_id``, ``ids``); null ids give an empty text.

    The library's mark character in a text comes back as a space, as with the library itself.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = piece_model(model).decode(batch.column("ids")).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], schema=schema)

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every row of ``documents``, and the checksum of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_documents(docs, model or default_model(), check=True).select("doc_id", F.size("ids").alias("n_pieces"), "ids", "decoded_crc32")
