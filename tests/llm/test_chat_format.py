"""Windows of conversations read back exactly; all chat turns here are made up."""

from __future__ import annotations

import hashlib
import random

from thresher.llm import chat_format as c
from thresher.llm.token_counts import byte_level_encoding, count_tokens, read_definition


def test_escaping_is_reversible():
    rng = random.Random(1)
    parts = ["<", "/", "s>", "[", "INST]", "</s>", "[INST]", "\\", " ", "x", "<\\/s>", "[/INST]"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        role = "".join(rng.choices(parts, k=3))
        assert c.unescape(c.escape(text)) == text
        assert c.read_turns(f"{c.turn_start(role)}{c.escape(text)}</s>" * 2) == [(role, text)] * 2


def conversations():
    rng = random.Random(2)
    say = lambda n: " ".join(rng.choices(["so", "</s>", "[INST]", "é", "well\n", "🙂"], k=n))
    rows = []
    for conv in range(40):
        for turn in range(rng.choice([1, 2, 9, 60])):
            role = "system" if not turn and conv % 2 else rng.choice(["user", "assistant", "tool"])
            rows.append((conv, turn, role, say(rng.choice([0, 3, 20, 90])), turn))
    return rows + [(50, 0, None, None, 0), (50, 0, None, None, 0), (None, 1, "assistant", "a", 0), (51, 0, "assistant", "b", 0), (51, None, "assistant", "a", 0)]


def test_digests_windows_and_budget(spark):
    rows = conversations()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tokens int").repartition(7)
    windows = c.format_conversations(turns, read_definition(), budget=120, history=40)
    got = {r.conv_id: r for r in c.conversation_digests(windows).collect()}
    want: dict = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1])):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert got.keys() == want.keys()
    for conv, said in want.items():
        loss = "".join(t for r, t in said if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(said), hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())

    encoding, repeated = byte_level_encoding(read_definition()), 0
    for w in windows.collect():
        said, new = c.read_turns(w.text), c.read_turns(w.text[w.fresh :])
        if w.window and want[w.conv_id][0][0] == "system":
            assert said[0] == want[w.conv_id][0]
        repeated += len(said) - len(new)
        assert new and (count_tokens(encoding, w.text) <= 125 or len(new) == 1)
        assert all(s.start >= w.fresh for s in w.loss)
    assert repeated > 50
    assert c.conversation_digests(c.format_conversations(turns.limit(0), read_definition())).count() == 0
