"""Near-copies, shared passages and nearest vectors against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.jaccard import link_regions, similar_texts
from tessera.llm.mixture import mixed_documents
from tessera.llm.neighbours import nearest_neighbours
from tessera.llm.substrings import remove_repeats

_RANDOM = random.Random(8)
_WORDS = ["".join(_RANDOM.choices("abcdefghij", k=_RANDOM.randint(2, 8))) for _ in range(3000)]


def _text(n: int) -> str:
    return " ".join(_RANDOM.choices(_WORDS, k=n))


def _set(text: str | None, size: int) -> set:
    words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_components_equal_all_pairs(spark):
    # Made up for the test: copies with a few words changed, in a chain and around a centre, and odd rows.
    texts = [None, "", "  ", "one", "ONE", "one two", "one  two\n", _text(3000)]
    for _ in range(4):
        words = _text(120).split()
        for _ in range(25):
            words = list(words)
            words[_RANDOM.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
            far = list(words)
            for k in _RANDOM.sample(range(len(far)), 4):
                far[k] = "far"
            texts.append(" ".join(far))
    sets = [_set(t, 3) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b in range(a):
                if x and sets[b] and label[a] != label[b] and 100 * len(x & sets[b]) >= 90 * len(x | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("kind", F.lit(1))
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts(spark, docs, 3, 90).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in range(len(texts))}
    assert similar_texts(spark, docs.where("false"), 3, 90).count() == 0


def test_region_with_more_members_than_pivots_finds_every_component(spark):
    # Made up for the test: sets on a line, each near only to the next; no pivot sees them all.
    rows = [(i, list(range(i * 2, i * 2 + 60))) for i in range(60)] + [(100 + i, [10**6 + i * 50 + k for k in range(60)]) for i in range(5)]
    sets = spark.createDataFrame(rows, "id long, grams array<long>")
    members = sets.select(F.lit(0).cast("long").alias("region"), "id", F.lit(60).cast("long").alias("n_shingles"))
    found = {r["id"]: r["component"] for r in connected_components(spark, link_regions(spark, members, sets, 90)).collect()}
    assert found == dict.fromkeys(range(60), 0)


def test_long_shared_passages_go_and_all_else_stays(spark):
    rows, shared = [], []
    for k in range(0, 200, 2):
        passage = _text(70 if k % 4 else 15)
        rows += [(k, f"{_text(50)} {passage}\n{_text(40)}"), (k + 1, f"{_text(9)}\n{passage} {_text(60)}")]
        shared += [k + 1] if k % 4 else []
    rows += [(900, None), (901, ""), (902, "\u00e9 "), (903, rows[0][1])]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, n_chars long").withColumn("row", F.lit(1))
    got = {r["doc_id"]: r for r in remove_repeats(spark, docs).collect()}
    for key, text in rows[:-1]:
        if key not in shared:
            assert got[key]["text"] == text
    cut = [len(dict(rows)[k].split()) - len(got[k]["text"].split()) for k in shared]
    assert sum(c > 0 for c in cut) >= 0.97 * len(shared) and max(cut) <= 70 and np.mean(cut) > 50
    assert got[903]["text"] == "" and got[903]["n_chars"] == 0
    assert remove_repeats(spark, docs.where("false")).count() == 0


def test_columns_of_any_name_keep_their_values(spark):
    passage = _text(200)
    docs = spark.createDataFrame([(k, f"{_text(60)} {passage}", 7, 8, "s") for k in (1, 2)], "doc_id long, text string, row int, removed int, source string")
    for got in (remove_repeats(spark, docs, report=None), mixed_documents(spark, docs)):
        assert got.columns == docs.columns and {(r["row"], r["removed"]) for r in got.collect()} == {(7, 8)}
    got = remove_repeats(spark, docs).orderBy("doc_id").collect()
    assert got[0]["removed"] is None and len(got[1]["removed"]) == 1 and got[1]["row"] == 7


def test_passages_go_from_rows_that_are_there_twice(spark):
    passage = _text(200)
    rows = [(1, f"{_text(60)} {passage}"), (2, f"{_text(60)} {passage} {_text(60)}")]
    docs = spark.createDataFrame([*rows, *rows], "doc_id long, text string")
    got = sorted((r["doc_id"], len(r["text"].split())) for r in remove_repeats(spark, docs).collect())
    assert [i for i, _ in got] == [1, 1, 2, 2]
    assert got[0][1] == 0 and got[1][1] == 260 and got[2][1] == 0 and 120 <= got[3][1] < 170


def test_neighbours_reach_the_recall_and_break_ties_by_id(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(3000, 24)) + 2 * random.normal(size=(12, 24))[random.integers(0, 12, 3000)]
    vectors[1000:1400] = vectors[1000]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0], []]
    table = spark.createDataFrame(rows + [(5000 + i, v) for i, v in enumerate(odd)], "id long, vector array<double>")
    got = nearest_neighbours(spark, table.withColumn("key", F.lit(0)), F.col("id") % 50 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, found in got.groupby("query_id"):
        score = unit @ unit[query]
        score[query] = -9
        assert np.allclose(score[found["id"]], found["score"]) and sorted(found["rank"]) == [1, 2, 3, 4, 5]
        hits += len(set(np.lexsort((np.arange(3000), -score.round(12)))[:5]) & set(found["id"]))
    assert hits >= 0.9 * 5 * 60
    assert got[got.query_id == 1050].sort_values("rank")["id"].tolist() == [1000, 1001, 1002, 1003, 1004]
    assert nearest_neighbours(spark, table.where("false"), F.lit(True)).count() == 0


def test_vectors_of_any_length_have_neighbours(spark):
    random = np.random.default_rng(3)
    plain = random.normal(size=(8, 6))
    want = None
    for scale in (1.0, 1e-200, 1e200, 1e-310):
        table = spark.createDataFrame([(i, (v * scale).tolist()) for i, v in enumerate(plain)], "id long, vector array<double>")
        got = [(r["query_id"], r["rank"], r["id"]) for r in nearest_neighbours(spark, table, F.lit(True)).orderBy("query_id", "rank").collect()]
        want = want or got
        assert len(got) == 40 and got == want


def test_texts_without_repeats_are_not_shuffled(spark):
    texts = [" ".join(f"w{i if i % 10 else 0}x{k}" for k in range(60)) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).localCheckpoint()
    before = {r[0]: r[1] for r in docs.select("doc_id", F.spark_partition_id()).collect()}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more passages than can be sent to every task
    try:
        got = remove_repeats(spark, docs).select("*", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(r["doc_id"] for r in got if r["removed"]) == list(range(10, 200, 10))
    assert all(r["text"] == texts[r["doc_id"]] for r in got if not r["removed"]) and len(got) == 200
    assert len({(before[r["doc_id"]], r["part"]) for r in got if not r["removed"]}) == 4
