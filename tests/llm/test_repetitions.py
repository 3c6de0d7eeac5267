"""Runs against a comparison of every period at every place."""

from __future__ import annotations

import hashlib
import random
import re
import time

from tessera.llm.repetitions import periodic_runs, run_digests

_RANDOM = random.Random(5)


def _plain(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, 2 * period):
                    runs.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2]))


def _words(size: int) -> list[str]:
    """Made up for the test: pieces repeated a few times, whole and in part, among other words."""
    out = []
    while len(out) < size:
        piece = _RANDOM.choices("abcde"[: _RANDOM.randint(1, 5)], k=_RANDOM.randint(1, 12))
        out += (piece * _RANDOM.randint(1, 6))[: _RANDOM.randint(1, 60)]
    return out[:size]


def test_runs_equal_those_of_every_period():
    for k in range(400):
        words = _words(_RANDOM.randint(0, 120))
        for least in (2, 12):
            assert periodic_runs([*map(ord, words)], least) == _plain(words, least), words


def test_digests_of_whole_texts(spark):
    texts = [None, "", "  \n", "one", "x " * 12, "x " * 11, "a b\tc\n" * 5, "no repeats in this text at all, none of any kind whatever\n"]
    texts += [" ".join(_words(20)) + " " + _RANDOM.choice([" ", "\n", "\x0b"]).join(_words(_RANDOM.randint(20, 300))) for _ in range(150)]
    texts += ["long text " * 70_000, *texts[6:9]]
    got = {r["doc_id"]: r for r in run_digests(spark, spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _plain(words) if len(words) < 1000 else [(0, 140_000, 2)]
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert tuple(got[i])[1:5] == (len(runs), *longest)
        assert got[i]["exponent_milli"] == (1000 * longest[1] // longest[2] if runs else None)
        assert got[i]["runs_sha256"] == digest("".join(f"{s},{n},{p}\n" for s, n, p in runs))
        assert got[i]["collapsed_sha256"] == digest(" ".join(w for k, w in enumerate(words) if k not in dropped))
    assert len(got) == len(texts)


def test_work_grows_with_the_text_not_with_its_square():
    times = []
    for size in (5_000, 40_000):
        start = time.process_time()
        assert periodic_runs([*range(50)] * (size // 50)) == [(0, size, 50)]
        times.append(time.process_time() - start)
    assert times[1] < 30 * max(times[0], 0.01)
