"""Language identification by a bidirectional gated recurrent network over the bytes of a text.

The network labels every byte with a probability for each language, and a
document's probabilities are the mean over its bytes.  It is trained in numpy by
backpropagation through time on a bounded sample of labelled documents.  Gates
are clipped lines instead of exponentials, which makes a pass over a byte cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
HIDDEN = 8
#: Bytes that the network reads in one go; longer texts are read in such windows.
WINDOW_BYTES = 96
#: Windows read side by side.
ROWS = 4096
#: About so many labelled documents of each language are used in training, at most.
SAMPLE_DOCUMENTS = 1500


@dataclass
class Direction:
    """Weights of one reading direction: input by byte value, recurrent, bias of the recurrent candidate."""

    by_byte: np.ndarray  # (3 * hidden, 256): update, reset, candidate
    recurrent: np.ndarray  # (3 * hidden, hidden)

    def read(self, window: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (steps, hidden, rows) after each byte of ``window`` (steps, rows)."""
        steps, rows = window.shape
        h = self.recurrent.shape[1]
        states = np.zeros((steps + 1, h, rows), dtype=np.float32)
        for t in range(steps):
            before = states[t]
            x = np.take(self.by_byte, window[t], axis=1)
            u = self.recurrent @ before
            gates = x[:2 * h]
            gates += u[:2 * h]
            np.clip(gates, 0, 1, out=gates)
            candidate = x[2 * h:]
            candidate += gates[h:] * u[2 * h:]
            np.clip(candidate, -1, 1, out=candidate)
            # new state = candidate + update * (old - candidate)
            after = states[t + 1]
            np.subtract(before, candidate, out=after)
            after *= gates[:h]
            after += candidate
            if keep is not None:
                keep.append((gates, candidate, u[2 * h:]))
        return states

    def gradients(self, window: np.ndarray, states: np.ndarray, kept: list, above: np.ndarray) -> list[np.ndarray]:
        """Gradients of both weights, given those of each state, going back through time."""
        h = self.recurrent.shape[1]
        by_byte, recurrent = np.zeros_like(self.by_byte), np.zeros_like(self.recurrent)
        later = np.zeros_like(states[0])
        for t in range(len(window) - 1, -1, -1):
            gates, candidate, u = kept[t]
            before, d = states[t], above[t] + later
            update, reset = gates[:h], gates[h:]
            d_candidate = d * (1 - update) * (np.abs(candidate) < 1)
            d_gates = np.concatenate([d * (before - candidate), d_candidate * u]) * ((gates > 0) & (gates < 1))
            inner = np.concatenate([d_gates, d_candidate * reset])
            recurrent += inner @ before.T
            later = d * update + self.recurrent.T @ inner
            outer = np.concatenate([d_gates, d_candidate])
            for row in range(3 * h):
                by_byte[row] += np.bincount(window[t], outer[row], 256)
        return [by_byte, recurrent]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray  # (languages, 2 * hidden + 1)

    def label(self, window: np.ndarray, keep: tuple[list, list] = (None, None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities (steps, languages, rows) of every byte, and the states of both directions."""
        ahead = self.forward.read(window, keep[0])
        back = self.backward.read(window[::-1], keep[1])
        h = ahead.shape[1]
        scores = self.output[:, :h] @ ahead[1:] + self.output[:, h:2 * h] @ back[:0:-1] + self.output[:, 2 * h:]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, ahead, back


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows (window, byte), padded with zeros, and the text of each window."""
    counts = np.array([-(-len(t) // WINDOW_BYTES) for t in texts])
    flat = b"".join([t.ljust(n * WINDOW_BYTES, b"\0") for t, n in zip(texts, counts)])
    return np.frombuffer(flat, np.uint8).reshape(-1, WINDOW_BYTES), np.repeat(np.arange(len(texts)), counts)


def train(texts: list[str], labels: list[str], steps: int = 250, rows: int = 256, seed: int = 7) -> LanguageModel:
    """Fit a model to labelled texts, drawing every language equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, owner = _windows([t.encode() for t in texts])
    of_language = np.array([languages.index(x) for x in labels])[owner]
    by_language = [np.flatnonzero(of_language == k) for k in range(len(languages))]

    def direction() -> Direction:
        by_byte = rng.normal(0, 0.3, (3 * HIDDEN, 256))
        by_byte[:2 * HIDDEN] += 0.5
        return Direction(by_byte.astype(np.float32), rng.normal(0, 0.2, (3 * HIDDEN, HIDDEN)).astype(np.float32))

    model = LanguageModel(languages, direction(), direction(),
                          rng.normal(0, 0.3, (len(languages), 2 * HIDDEN + 1)).astype(np.float32))
    weights = [model.forward.by_byte, model.forward.recurrent, model.backward.by_byte, model.backward.recurrent, model.output]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        target = rng.integers(len(languages), size=rows)
        window = np.ascontiguousarray(windows[[rng.choice(by_language[k]) for k in target]].T)
        kept: tuple[list, list] = ([], [])
        error, ahead, back = model.label(window, kept)
        error[:, target, np.arange(rows)] -= 1  # gradient of the cross entropy at each byte
        error *= (window != 0)[:, None] / np.float32(rows * WINDOW_BYTES)
        both = np.concatenate([ahead[1:], back[:0:-1], np.ones_like(ahead[1:, :1])], axis=1)
        d_output = np.einsum("tkr,thr->kh", error, both)
        d_ahead, d_back = model.output[:, :HIDDEN].T @ error, model.output[:, HIDDEN:2 * HIDDEN].T @ error
        found = [*model.forward.gradients(window, ahead, kept[0], d_ahead),
                 *model.backward.gradients(window[::-1], back, kept[1], d_back[::-1]), d_output]
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, found, means, squares):  # Adam
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= (rate * m / (1 - 0.9 ** step) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def has_letter(text: str) -> bool:
    """Whether a text holds a letter of any script; signs such as a raised two are none."""
    return any(map(str.isalpha, text))


def identify(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and its mean probability for each text; ``und`` with 0 if it has no letter."""
    raw = [t.encode() if t is not None and has_letter(t) else b"" for t in texts]
    sums = np.zeros((len(model.languages), len(texts)))
    windows, owner = _windows(raw)
    for start in range(0, len(windows), ROWS):
        window = np.ascontiguousarray(windows[start:start + ROWS].T)
        found, _, _ = model.label(window)
        mean = np.einsum("tkr,tr->kr", found, (window != 0).astype(np.float32))
        for k in range(len(model.languages)):
            sums[k] += np.bincount(owner[start:start + ROWS], mean[k], len(texts))
    best, total = sums.argmax(axis=0), np.maximum(sums.sum(axis=0), 1e-9)
    known = [len(t) > 0 for t in raw]
    return ([model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
            [float(s) if k else 0.0 for s, k in zip(sums.max(axis=0) / total, known)])


def train_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Train on a sample of ``labelled`` (``doc_id``, ``text``, ``lang``); None if no row has a label and a letter.

    The sample holds about 1500 documents of each language, picked by a hash of their
    id, with their whole texts.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}"))
    counts = {r.lang: r["count"] for r in labelled.where("lang is not null").groupBy("lang").count().collect()}
    if not counts:
        return None
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_DOCUMENTS / n))))
    sample = usable.where(spread < share[F.col("lang")] * 1_000_003).select("doc_id", "text", "lang").collect()
    sample = sorted((r for r in sample if has_letter(r.text)), key=lambda r: (r.doc_id is None, r.doc_id, r.lang, r.text))
    return train([r.text for r in sample], [r.lang for r in sample]) if sample else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` (0 to 1) from each whole ``text``.

    A null text, or one without a letter, is ``und`` with score 0, as is every text
    without a model.  Other columns, repeated rows and row order are kept.
    """
    kept = [f.name for f in docs.schema if f.name not in ("lang_pred", "score")]
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            if model is None:
                languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            else:
                languages, scores = identify(model, texts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*kept, "lang_pred", "score"])

    return docs.select(*kept).mapInArrow(run, schema)


def held_out(parts: int, part: int) -> Column:
    """Whether a document's checksum puts it in the part that is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every row of ``documents``; a quarter of them is kept from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out(4, 2)))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
