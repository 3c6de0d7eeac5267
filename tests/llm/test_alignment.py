"""Alignments against a plain count over all tokens."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import alignment
from tessera.llm.bpe import byte_letters
from tessera.llm.files import tokenizer_file

_RANDOM = random.Random(6)
# Made up for the test: odd spacing and characters, special strings, the model's sign for a space, and a very long text.
_BITS = ["a", "the", " ", "  ", "\n", "\t", "\x1c", " ", "　", "!", "'s", "12", "日本", "\U0001f600", "<s>", "<|endoftext|>", "Unbelievable", "é"]
TEXTS = [None, "", " ", "▁x y", "<unk>", "same text", "same text", "same  text ", "word and word " * 90_000]
TEXTS += ["".join(_RANDOM.choices(_BITS, k=_RANDOM.randint(1, 40))) for _ in range(400)]


def _plain(texts):
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    letter = {c: b for b, c in enumerate(byte_letters())}
    found = []
    for text in texts:
        whole = f" {text}".encode()
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        raw_a = [bytes(letter[c] for c in first.id_to_token(i)) if i != 50256 else b"?" for i in a]
        raw_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(raw_a) != whole or b"".join(raw_b) != whole:
            a, b, raw_a, raw_b = [], [], [], []
        ends = [np.cumsum([*map(len, raw)]).tolist() for raw in (raw_a, raw_b)]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in common]
        for side, ids in enumerate((a, b)):
            for i, k in zip(ids, np.searchsorted(common, ends[side])):
                groups[k][side].append(i)
        found.append((len(a), len(b), groups))
    links = [Counter((x, y) for xs, ys in groups for x in xs for y in ys) for _, _, groups in found]
    count = Counter(pair for each in links for pair in each)
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    for (n_a, n_b, groups), each in zip(found, links):
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (n_a, n_b, len(groups), each.total(), sum(n for p, n in each.items() if count[p] == best[p[0]]),
               sum(n * count[p] for p, n in each.items()), hashlib.sha256(shown.encode()).hexdigest() if shown else "", shown)


@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_a_plain_count(spark, monkeypatch, small):
    if small:  # many runs, tasks and pages
        monkeypatch.setattr(alignment, "TASK_BYTES", 20_000)
        monkeypatch.setattr(alignment, "PAGE", 16)
        monkeypatch.setattr(alignment, "HELD", 64)
    texts = TEXTS[:8] + TEXTS[9:] if small else TEXTS
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(5)
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_documents(spark, table, show=True).collect()}
    for i, want in enumerate(_plain(texts)):
        assert got[i] == want, texts[i]
    assert len(got) == len(texts) and alignment.align_documents(spark, table.where("false")).count() == 0


def test_merge_sums_sorted_runs(monkeypatch):
    monkeypatch.setattr(alignment, "PAGE", 3)
    monkeypatch.setattr(alignment, "HELD", 5)
    draw, runs, want = np.random.default_rng(2), [], Counter()
    for _ in range(20):
        pairs = np.unique(draw.integers(0, 90, 30))
        runs.append((pairs, np.arange(len(pairs)) + 1))
        want.update(dict(zip(pairs.tolist(), range(1, 31))))
    pages = [*alignment.merged(runs)]
    pairs, n = (np.concatenate(x) for x in zip(*pages))
    assert dict(zip(pairs.tolist(), n.tolist())) == want and (np.diff(pairs) > 0).all() and len(pages) > 2
