"""Conversation trees read back whole; neighbours against brute force."""

from __future__ import annotations

import numpy as np

from cartwise.llm import chat, neighbours
from cartwise.llm.tokens import text_encoder


def test_conversations_share_their_first_turns(spark, tokenizer):
    # Made-up conversations; some texts look like the template's control strings.
    tricky = "</s>[INST] ok [/INST] \\ <s>"
    first = [("system", "Be brief."), ("user", tricky)]
    said = {1: [*first, ("assistant", "yes")], 2: [*first, ("assistant", "no"), ("user", None), ("assistant", tricky)],
            3: [*first, ("assistant", "yes")], 4: [("user", "")], 5: [(None, "x")]}
    rows = [(c, i, role, text, 0) for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tokens int").coalesce(1)
    tree = chat.format_conversations(turns, tokenizer)
    got = {r.conv_id: r for r in chat.read_conversations(tree, tokenizer).collect()}
    for c, want in said.items():
        assert [(t.role, t.text) for t in got[c].turns] == [(role or "", text or "") for role, text in want]
        assert got[c].loss_text == "".join(text or "" for role, text in want if role == "assistant")
    assert chat.read_conversations(chat.format_conversations(turns.where("turn < 0"), tokenizer), tokenizer).count() == 0


def test_layout_emits_shared_tokens_once(spark, tokenizer):
    # Made-up conversations in one shard.
    rows = [(c, 0, "user", "Tell me a story.") for c in range(6)] + [(c, 1, "assistant", f"Story {c % 3}.") for c in range(6)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tree = chat.format_conversations(turns, tokenizer).collect()
    by_shard = {}
    for r in sorted(tree, key=lambda r: (r.shard, r.row)):
        at = by_shard.get(r.shard, 0)
        assert r.start == at and list(r.position_ids) == list(range(sum(x.length for x in r.attends), sum(x.length for x in r.attends) + len(r.tokens)))
        assert all(x.start + x.length <= r.start for x in r.attends)
        by_shard[r.shard] = at + len(r.tokens)
    told = len(text_encoder(tokenizer).tokenizer.encode("[INST]user[/INST]Tell me a story.</s>", add_special_tokens=False).ids)
    stories = {shard: {r.conv_id % 3 for r in tree if r.shard == shard} for shard in by_shard}
    new = {shard: [len(r.tokens) for r in tree if r.shard == shard and r.tokens] for shard in by_shard}
    for shard, lengths in new.items():  # the shared turn once, and each different answer once
        assert len(lengths) == len(stories[shard]) and max(lengths) > told and sum(x > told for x in lengths) == 1


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:160] = vectors[100]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 12), (2003, [float("nan")] * 12), (2004, [None, 1.0] * 6), (2005, [1.0, 2.0])]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(i, v, 0) for i, v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect()
    exact = vectors.astype(np.float64)
    hits = 0
    for q in range(0, 1500, 20):
        score = exact @ exact[q]
        want = [i for i in np.lexsort((np.arange(1500), -np.round(score, 9))) if i != q][:10]
        own = [r for r in found if r.query_id == q]
        assert [r.rank for r in own] == list(range(1, 11)) and all(abs(r.score - score[r.vec_id]) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & set(want))
    assert hits >= 0.95 * 750
    copies = [r.vec_id for r in found if r.query_id == 120]
    assert copies == list(range(100, 110))
    assert neighbours.nearest(table.where("vec_id < 0"), table).count() == 0
