"""Languages, quality, likelihoods, mixtures, archives and the pipeline."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import archives, language, markov, mixture, quality
from tessera.sources.tables import load_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the test.
ODD = [None, "", " \n ", "12 34", "a", "x y x y x y x y", "a\nb\na\n\n\nb c\n b c", "# | & \u00e9\u00e9 #", "Word " * 4000]


@pytest.fixture
def odd_docs(spark):
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", 0) for i, t in enumerate(ODD + ODD[-2:])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_languages_of_held_out_documents(spark, sf01, odd_docs):
    got = language.document_languages(spark, sf01).join(load_table(spark, sf01, "documents"), "doc_id").where("held_out AND lang IS NOT NULL")
    assert got.where("lang_pred = lang").count() >= 0.97 * got.count()
    model = language.fit_languages(spark, odd_docs)
    found = [r[0] for r in odd_docs.orderBy("doc_id").select(language.predict_language(F.col("text"), spark, model)).collect()]
    assert [r["lang"] for r in found[:5]] == ["und"] * 4 + ["en"] and all(0 <= r["score"] <= 1 for r in found)
    assert language.fit_languages(spark, odd_docs.where("false")) is None


def test_quality_counts_equal_a_plain_count(spark, odd_docs):
    def plain(text):
        text = text or ""
        words, seen, lines = WORD.findall(text), set(), 0
        for line in filter(WORD.search, text.split("\n")):
            lines += line in seen
            seen.add(line)
        runs = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(inside)

    rows = quality.judge_texts(spark, odd_docs).collect()
    texts = {i: t for i, t in enumerate(ODD + ODD[-2:])}
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain(texts[r["doc_id"]])
    assert len(rows) == len(texts) and not any(r["kept"] for r in rows)
    assert quality.judge_texts(spark, odd_docs.where("false")).count() == 0


def test_letter_chances_add_up_to_one(spark):
    letters = np.random.default_rng(1).choice([*"a\u0436\u65e5\U0001f600"], 90_000, p=[0.4, 0.3, 0.2, 0.1])
    found = quality.letter_chances(spark, spark.createDataFrame([("".join(letters),)], "text string")).toPandas()
    assert len(found) == 4**4 and found["n"].sum() == 89_997
    assert np.allclose(found.groupby("context")["chance"].sum(), 1) and found["held"].between(0, 1, "neither").all()


@pytest.mark.parametrize("common", [quality.COMMON, 500])
def test_random_letters_fail_in_any_script(spark, monkeypatch, common):
    # Made up for the test: words of Cyrillic and Chinese characters, and a text of each with its letters shuffled.
    monkeypatch.setattr(quality, "COMMON", common)
    draw, rows = np.random.default_rng(3), []
    for lang, start, n in (("ru", 0x430, 32), ("zh", 0x4E00, 800)):
        words = ["".join(map(chr, start + draw.integers(0, n, draw.integers(3, 9)))) for _ in range(300)]
        texts = [" ".join(draw.choice(words, 200)) for _ in range(60)]
        letters = iter(draw.permutation([*texts[0].replace(" ", "")]))
        texts[0] = "".join(c if c == " " else next(letters) for c in texts[0])
        rows += [(k, t, lang) for k, t in enumerate(texts)]
    got = quality.judge_texts(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r["kept"] for r in got if r["doc_id"] == 0)
    assert sum(r["kept"] for r in got) >= 114


def test_likelihoods(spark, odd_docs):
    docs = odd_docs.select("doc_id", "text", (F.col("doc_id") % 2 == 0).alias("learn"))
    texts = {i: [*(w.lower() for w in WORD.findall(t or "")), None] for i, t in enumerate(ODD + ODD[-2:])}
    counts = Counter(w for i, words in texts.items() if i % 2 == 0 for w in words)
    total = log10(counts.total() + 0.5 * (len(counts) + 1))
    for r in markov.score_texts(spark, docs, states=2, rounds=2).collect():
        words = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), counts.total())
        assert r["base_score"] == pytest.approx(sum(log10(counts[w] + 0.5) - total for w in words)) and r["score"] < 0
    assert markov.score_texts(spark, docs.where("false")).count() == 0


def test_forward_recursion_sums_over_all_paths():
    model = markov.MarkovModel.start(np.full(5, 0.2), 3, 1)
    chance = model.first * model.classes[2]
    for symbol in (4, 0, 0, 1):
        chance = (chance @ model.moves) * model.classes[symbol]
    got = model.likelihood(np.array([1, 2, 4, 0, 0, 1], np.uint16), np.array([0, 1]), np.array([1, 5]))
    assert got[1] == pytest.approx(log10(chance.sum())) and got[0] == pytest.approx(log10(model.first @ model.classes[1]))


def test_mixture_meets_targets_and_repeats(spark, sf01, odd_docs):
    got = mixture.document_mixture(spark, sf01).toPandas()
    each = got.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (each.taken - each.target).abs().max() <= 1 and (got.taken <= 2 * got["size"]).all()
    again = mixture.document_mixture(spark, sf01).toPandas()
    assert dict(zip(got.doc_id, got.taken)) == dict(zip(again.doc_id, again.taken))
    mixed = mixture.mixed_documents(spark, odd_docs)
    words = sum(len(WORD.findall(r["text"])) for r in mixed.collect())
    assert mixed.columns == odd_docs.columns and abs(words - 1.5 * sum(len(WORD.findall(t or "")) for t in ODD + ODD[-2:])) <= 2
    assert mixture.mixed_documents(spark, odd_docs.where("false")).count() == 0


def test_mixture_takes_a_row_that_is_there_twice_as_two(spark, scratch):
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(100)), "s") for i in (1, 1, 2, 3)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = mixture.document_mixture(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in rows) == [1, 1, 2, 3]
    assert sum(r["taken"] for r in rows) == 600 and all(r["taken"] <= 200 for r in rows)
    mixed = [r["text"] for r in mixture.mixed_documents(spark, docs).collect()]
    assert sum(len(t.split()) for t in mixed) == 600 and len(mixed) <= 8


def test_near_copies_keep_one_of_equal_rows(spark):
    docs = spark.createDataFrame([(i, f"{i} one two three four five six") for i in (1, 1, 2)], "doc_id long, text string")
    docs = docs.union(spark.createDataFrame([(3, "something else altogether")], docs.schema))
    got = corpus_pipeline.remove_near_copies(spark, docs, "")
    assert sorted(r["doc_id"] for r in got.collect()) == [1, 2, 3]


def test_archives_give_back_every_payload(spark, scratch):
    # Made up for the test: copies, an archive within a page, letters of many bytes at a chunk's end.
    pages = [None, "", "short", "short", "p" * 100, "p" * 100, "\u65e5" * 90_000, "\u65e5" * 90_000, "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n" * 9]
    pages += ["ends with WARC/1.1", "WARC/1.1", "WARC/1.1\r", "-" * (archives.CHUNK_BYTES - 8) + "WARC/1.1 and on"]
    rows = spark.createDataFrame([(i, "http://a.example/\r\nb", p) for i, p in enumerate(pages)], "id long, uri string, payload string")
    archives.write_warc(spark, rows.withColumn("chunk", F.lit(1)), f"{scratch}/warc")
    got = {r["id"]: r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {0: None, 1: None, 2: None, 3: None, 4: None, 5: 4, 6: None, 7: 6, **dict.fromkeys(range(8, 13))}
    for i, page in enumerate(pages):
        payload = (page or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())


def test_pipeline_stages_take_odd_and_empty_tables(spark, odd_docs):
    for docs in (odd_docs, odd_docs.where("false")):
        for name, stage in corpus_pipeline.STAGES:
            columns, docs = docs.columns, stage(spark, docs, "")
            assert docs.columns == columns or name == "token ids"
        assert (docs.count() > 0) == (docs.agg(F.sum("n_tokens")).first()[0] is not None)
