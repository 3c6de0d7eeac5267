"""Chat texts against plain Python, and their round trip."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tessera.llm.chats import CONTROLS, PART, chat_digests, format_chats, read_chats

# Made up for the test: texts full of marks, backslashes and line breaks.
_RANDOM = random.Random(3)
_BITS = [*CONTROLS, "\\", "\\\\", "\n", "\n</s>\n", "a", " ", "日", "\U0001f600", "<", "s>", "$1", "%0A"]
TEXTS = [None, "", *("".join(_RANDOM.choices(_BITS, k=_RANDOM.randint(1, 12))) for _ in range(300))]


def test_digests_equal_those_of_the_input(spark):
    rows = [(i // 7 if i else None, i % 7 if i % 5 else 3, _RANDOM.choice(["user", "assistant", None, "a b\n<s>"]), t, "x") for i, t in enumerate(TEXTS)]
    rows += [(999, 0, "assistant", "word " * 300_000, "x"), rows[9], rows[9]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, body string")
    got = {r["conv_id"]: r for r in chat_digests(table).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == {r[0] for r in rows}
    texts = {r["conv_id"]: r for r in read_chats(format_chats(table.select("conv_id", "turn", "role", F.array(F.struct(
        F.lit("text").alias("kind"), "text", *(F.lit(None).alias(c) for c in ("ref", "width", "height", "seconds", "pages")))).cast(f"array<{PART}>").alias("parts")))).collect()}
    for key, found in got.items():
        turns = sorted(((r[1], r[2] or "", r[3] or "") for r in rows if r[0] == key), key=lambda t: t[0])
        out = [(t["role"], t["text"]) for t in texts[key]["turns"]]
        assert sorted(out) == sorted(t[1:] for t in turns) and found["n_turns"] == len(turns)
        if len({t[0] for t in turns}) == len(turns):
            assert out == [t[1:] for t in turns]
        learned = "".join(text for role, text in out if role == "assistant")
        assert found["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for role, text in out))
        assert (found["loss_chars"], found["loss_sha256"]) == (len(learned), digest(learned))
        assert found["formatted_chars"] == len(texts[key]["text"])
    assert chat_digests(table.where("false")).count() == 0


def test_attachments_stand_in_order_with_their_tokens(spark):
    part = lambda kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None: (kind, text, ref, width, height, seconds, pages)
    parts = [part("text", "see <image> "), part("image", ref="a.png", width=57, height=28), part("text", None), part("audio", ref="b.wav", seconds=1.01),
             part("document", ref="c.pdf", pages=2), part(None, "end"), part("image", ref="d.png")]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", [part("text", "ok")]), (1, 2, "user", None), (1, 3, "user", [])]
    table = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{PART}>")
    got = format_chats(table).first()
    assert got["text"] == "<s>user\nsee \\<image> <image><audio><document>end<image>\n</s>\n<s>assistant\nok\n</s>\n" + "<s>user\n\n</s>\n" * 2
    assert [tuple(a) for a in got["attachments"]] == [(0, "image", "a.png", 3), (0, "audio", "b.wav", 26), (0, "document", "c.pdf", 2048), (0, "image", "d.png", 0)]
    assert got["attachment_tokens"] == 2077 and [got["text"][a:b] for a, b in got["loss"]] == ["ok"]
