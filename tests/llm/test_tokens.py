"""Token operators: exact round trips, and the ids of the libraries themselves."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.llm import packing, pieces, token_files, tokens
from cartwise.llm.tokens import TextEncoder, text_encoder


def test_word_wise_ids_are_the_library_ids(odd_texts, tokenizer):
    encoder = text_encoder(tokenizer)
    assert encoder.encode(odd_texts) == encoder._whole([t or "" for t in odd_texts])


def test_words_in_use_are_remembered_when_memory_is_full(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 30)
    encoder, learnt = TextEncoder(tokenizer), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda new: (learnt.extend(new), learn(new)))
    texts = [f"the common words {' '.join(f'rare{i}x{j}' for j in range(10))}" for i in range(20)]
    found = [encoder.encode([text])[0] for text in texts]
    assert found == encoder._whole(texts)
    assert learnt.count("common") == 1 and len(encoder.words) <= 30


def test_a_word_is_remembered_once_whatever_mark_follows(tokenizer):
    encoder, marks = TextEncoder(tokenizer), [".", ",", ";", ":", "!", "?", ")", ".\nAnd", "***", ""]
    texts = [f"a plain word{mark} again" for mark in marks]
    assert encoder.encode(texts) == encoder._whole(texts)
    assert [w for w in encoder.words if "word" in w] == [" word"]


def test_marks_line_ends_and_blanks_in_any_order_give_the_library_ids(tokenizer):
    pick, encoder = random.Random(5), text_encoder(tokenizer)
    parts = ["word", "The", "é", "²", "½", "12", "ж", "字", "😀", " ", " ", " ", "  ", "\n", "\n", "\t", "\r\n", "\x85", "\xa0", "\x1c",
             ".", ",", "(", "_", "'s", "'", "’", "…", "—", "</s>", "\u0301", "\u200d"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(12))) for _ in range(20_000)]
    assert encoder.encode(texts) == encoder._whole(texts)


def test_pieces_are_the_library_pieces_and_decode(spark, odd_docs, odd_texts, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = pieces.piece_model(path).library
    encoded = pieces.encode_documents(odd_docs, path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(odd_texts)}
    assert {r.doc_id: r.text for r in pieces.decode_documents(encoded, path).collect()} == {i: t or "" for i, t in enumerate(odd_texts)}
    assert pieces.encode_documents(no_docs, path).count() == 0
    cut = spark.createDataFrame([(1, library.encode("é 字 😀")[:-1]), (2, None), (3, [])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in pieces.decode_documents(cut, path).collect()} == {1: library.decode(library.encode("é 字 😀")[:-1]), 2: "", 3: ""}


def test_every_document_is_decoded_from_its_pieces(spark, odd_docs, odd_texts, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = pieces.document_pieces(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.decoded_crc32 for r in rows} == {i: zlib.crc32((t or "").encode()) for i, t in enumerate(odd_texts)}


def test_unigram_words_have_the_best_score():
    model = pieces.PieceModel.__new__(pieces.PieceModel)
    model.bpe, model.bytes, model.unknown, model.unknown_score, model.words = False, {}, 0, -20.0, {}
    model.score = {"▁": -2.0, "a": -3.0, "b": -3.0, "ab": -4.0, "▁a": -3.5, "bab": -5.0, "▁ab": -9.0}
    model.ids = {p: i + 1 for i, p in enumerate(model.score)}
    model.usable, model.suffixes = set(model.ids), {p[i:] for p in model.ids for i in range(len(p))}

    def best(word):  # all ways to cut the word
        if not word:
            return 0.0, []
        return max(((model.score[word[:n]] + best(word[n:])[0], [word[:n], *best(word[n:])[1]])
                    for n in range(1, len(word) + 1) if word[:n] in model.score), default=(-np.inf, []))

    words = ["▁abab", "▁ab", "▁abb", "▁babab", "▁a"]
    model.learn(words)
    for word in words:
        found = np.frombuffer(model.words[word], "<i4")
        assert sum(model.score[list(model.score)[i - 1]] for i in found) == best(word)[0]


def test_packing_places_every_token_once(odd_docs, odd_texts, no_docs, tokenizer):
    want = {i: raw + b"\1\0\0\0" for i, raw in enumerate(text_encoder(tokenizer).encode(odd_texts))}
    rows = packing.pack_documents(odd_docs.coalesce(1), tokenizer, window=64).collect()
    got, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.doc_tokens == len(want[r.doc_id]) // 4
        got[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: b"".join(raw for _, raw in sorted(p)) for i, p in got.items()} == want
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) == -(-sum(map(len, want.values())) // 4 // 64)
    assert packing.pack_documents(no_docs, tokenizer).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_closest_lengths_are_as_close_as_any(seed):
    rng = np.random.default_rng(seed)
    counts = Counter(rng.integers(1, 30, 8).tolist())
    space = int(rng.integers(5, 90))
    sums = {0}
    for length in counts.elements():
        sums |= {s + length for s in sums}
    chosen = packing.closest_lengths(counts, space)
    assert all(counts[n] >= times for n, times in chosen.items())
    assert sum(n * times for n, times in chosen.items()) == max(s for s in sums if s <= space)


def test_token_files_give_back_all_ids(spark, odd_docs, odd_texts, no_docs, tokenizer, tmp_path):
    token_files.write_token_files(odd_docs, str(tmp_path / "files"), tokenizer)
    rows = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect()
    start = 0
    for r, raw in zip(rows, text_encoder(tokenizer).encode(odd_texts), strict=True):
        assert bytes(r.ids) == raw + b"\2\0\0\0" and r.start == start and r.n_tokens == len(r.ids) // 4
        start += r.n_tokens
    token_files.write_token_files(no_docs, str(tmp_path / "none"), tokenizer)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_damaged_block_is_found():
    ids = np.random.default_rng(1).zipf(1.4, 5000).clip(max=900).astype("<u4")
    segment = token_files.encode_segment(ids, lanes=4, block_tokens=1000)
    assert (token_files.decode_segment(segment) == ids).all()
    at = segment["blocks"][2]["start"] + 60
    segment["payload"] = segment["payload"][:at] + bytes([segment["payload"][at] ^ 1]) + segment["payload"][at + 1:]
    with pytest.raises(ValueError):
        token_files.decode_segment(segment)
