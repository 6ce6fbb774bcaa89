"""Repairs of made-up conversations against a search through all of them."""

import itertools
import random

from brook.llm import chat


def least_cost(roles):
    """The cheapest repair, by trying every legal conversation and every way to fit the turns in."""
    best = 1 << 30

    def go(i, state, cost):
        nonlocal best
        if cost >= best:
            return
        if i == len(roles):
            best = min(best, cost + chat.ending(state))
            return
        for more, after, _ in chat.moves(state, roles[i]):
            go(i + 1, after, cost + more)

    go(0, "", 0)
    return best


def is_legal(text):
    roles = [part.split("\n", 1)[0] for part in text.split("<|im_start|>")[1:]]
    roles = roles[1:] if roles[:1] == ["system"] else roles
    return roles == list(itertools.islice(itertools.cycle(["user", "assistant"]), len(roles))) and len(roles) % 2 == 0


def test_cheapest_legal_repair_across_segments(spark, monkeypatch):
    rnd = random.Random(6)
    rows = [(c, t, rnd.choice(["user", "assistant", " User", "system", "tool", None]), f"<|im_end|>{c}.{t}", "x")
            for c in range(60) for t in range(rnd.randint(1, 7))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, entry string").repartition(4)
    for segment in (256, 2):
        monkeypatch.setattr(chat, "SEGMENT", segment)
        parts = chat.format_conversations(turns).collect()
        for conv_id in range(60):
            own = sorted((p for p in parts if p.conv_id == conv_id), key=lambda p: p.part)
            text = "".join(p.text for p in own)
            given = [r for r in rows if r[0] == conv_id]
            roles = [r[2].strip().lower() if r[2] and r[2] != "tool" else None for r in given]
            assert is_legal(text) and sum(p.cost for p in own) == least_cost(roles)
            assert own[-1].n_turns and all(f"{r[0]}.{r[1]}" in text for r in given) and text.count("< |im_end|>") == len(given)


def test_legal_conversation_is_unchanged_and_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "system", "s"), (1, 1, "user", "a"), (1, 2, "assistant", None), (None, None, None, None), (None, None, None, None), (2, 0, "user", "q"), (2, 0, "user", "q")]
    found = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert found[1].cost == 0 and found[1].text == (
        "<|im_start|>system\ns<|im_end|>\n<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert found[2].joined == 1 and found[2].inserted == 1 and found[None].n_turns == 2 and is_legal(found[None].text)
    assert chat.format_conversations(spark.createDataFrame([], schema)).count() == 0
