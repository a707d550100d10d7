"""Removal of repeated passages against a count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cartwise.llm import repeats


def brute_force(texts: list[str | None], length: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans, at = [], 0
        for i in range(len(d) + 1):
            if i == len(d) or gone[i] != gone[at]:
                if i > at and gone[at]:
                    spans.append((at, i))
                at = i
        out.append((spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def test_buckets_hold_equal_strings_in_order():
    rng = random.Random(4)
    data = bytes(rng.choice(b"ab") for _ in range(600)) + b"ab" * 80
    for depth in (3, 8, 20, 41):
        bucket = repeats.sorted_buckets(np.frombuffer(data, np.uint8), depth)
        strings = [(data + bytes(depth))[i:i + depth] for i in range(len(data))]
        first = {s: i for i, s in reversed(list(enumerate(sorted(strings))))}
        assert bucket.tolist() == [first[s] for s in strings]


@pytest.mark.parametrize("crowd", [10_000, 2])
def test_repeats_match_a_count_of_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "SLICE_BYTES", 700)  # long texts are looked at in pieces
    rng = random.Random(7)

    def letters(n: int) -> str:
        return "".join(rng.choice("abcdeé字 ") for _ in range(n))

    passage, line = letters(60), letters(35)
    texts = [None, "", "short", passage, letters(300) + passage, passage + letters(20), letters(2000), line * 9, "a" * 90, "ab" * 50,
             letters(25) + line + letters(30), line + passage[:45], passage[10:50] + letters(9)]
    texts += [letters(50) + passage[rng.randrange(20):rng.randrange(40, 60)] + letters(50) for _ in range(60)]
    texts += [texts[4]] * 3
    rows = [(i if i % 7 else None, t, "x", i) for i, t in enumerate(texts)] + [(3, passage, "y", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, row long")
    got = repeats.without_repeats(docs, length=40, crowd=crowd).collect()
    want = brute_force([r[1] for r in rows], 40)
    as_key = sorted((str(r.doc_id), r.text or "", [(s.start, s.end) for s in r.repeats], bytes(r.kept)) for r in got)
    assert as_key == sorted((str(r[0]), r[1] or "", spans, kept) for r, (spans, kept) in zip(rows, want))


def test_odd_documents(odd_docs, no_docs, odd_texts):
    got = {r.doc_id: r for r in repeats.without_repeats(odd_docs).collect()}
    want = brute_force(odd_texts, 400)
    assert {i: ([(s.start, s.end) for s in r.repeats], bytes(r.kept)) for i, r in got.items()} == dict(enumerate(want))
    assert repeats.without_repeats(no_docs).count() == 0
