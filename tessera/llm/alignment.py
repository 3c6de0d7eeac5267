"""Alignment of two tokenizers over a corpus: which tokens of one stand where those of the other do.

Where tokens of both end at the same byte, a text is cut into groups, and inside a group every token of
one side is linked with every token of the other. How many documents link two ids tells how well they fit.

That count needs each pair with each of its documents, far more records than there are documents. Tasks
write them as runs, sorted by pair, compressed, and apart by the first side's id. The runs' pairs are then
merged part by part to count documents; in this order all pairs of an id stand together, which gives its
best partner. With the counts at hand, each run is read once more and adds up what its documents get.
A pair that all documents have is one record in a run, and large parts are dealt to several tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.bpe import byte_letters
from tessera.llm.files import read_bytes, tokenizer_file
from tessera.llm.kept import kept
from tessera.llm.pieces import PieceTable, gather, sums
from tessera.llm.token_counts import SPACE
from tessera.llm.words import BLOCK_BYTES, byte_ranges, text_bytes
from tessera.session import ship_package
from tessera.sources.tables import load_table
from tessera.workspace import materialize, settle

#: Parts that pairs are dealt to by their first id. A part has at most its ids times the other vocabulary.
PARTS = 64
#: Links that a task holds before it writes them as runs.
RUN_LINKS = 1 << 21
#: Bytes of runs of one part that go to one task.
TASK_BYTES = 32 << 20
#: Pairs that a merge reads of a run at once, and holds in all before it looks which are complete.
PAGE, HELD = 1 << 14, 1 << 20

#: From a space after no white space to the next; no token of either side reaches across.
_PIECE = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*")


def part_of(ids: np.ndarray) -> np.ndarray:
    """The part of each first id; neighbouring ids, alike in frequency, go to different ones."""
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(58)).astype(np.uint8)


class _Strings:
    """Byte strings laid end to end."""

    def __init__(self, strings: list[bytes]):
        self.lengths = np.array([*map(len, strings)], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(strings), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return gather(self.letters, self.starts[ids], self.lengths[ids])


class Aligner:
    """Groups and links of texts under a byte-level tokenizer and a SentencePiece model."""

    def __init__(self, first: bytes, second: bytes):
        self.first = Tokenizer.from_str(first.decode())
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        letter = {c: bytes([b]) for b, c in enumerate(byte_letters())}
        special = {i: t.content.encode() for i, t in self.first.get_added_tokens_decoder().items()}
        names = {i: t for t, i in self.first.get_vocab().items()}
        self.bytes_a = _Strings([special.get(i) or b"".join([letter[c] for c in names.get(i, "")]) for i in range(max(names) + 1)])
        self.width = self.second.get_piece_size()
        if len(self.bytes_a.lengths) * self.width > 1 << 31:
            raise ValueError("the vocabularies have too many pairs of ids")
        pieces = [self.second.id_to_piece(i) for i in range(self.width)]
        self.bytes_b = _Strings([bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)])
        self.numerals = _Strings([b"%d," % i for i in range(max(len(names), self.width) + 1)])
        lone = self.second.encode("a ", num_threads=1)
        self._space = lone[len(self.second.encode("a", num_threads=1)) :]
        self._sizes, self._shown = np.zeros((3, 0), np.int64), []
        self.table = PieceTable(self._encode)

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        """Pairs linked in each piece. Keeps its numbers of tokens and groups, and the groups as text; -1 groups if tokens don't spell it."""
        if not self.table._numbers:  # the table has started anew
            self._sizes, self._shown = np.zeros((3, 0), np.int64), []
        a_ids = [e.ids for e in self.first.encode_batch_fast(pieces, add_special_tokens=False)]
        # The library puts a space before what it encodes.
        b_ids = [self._space if p == " " else ids for p, ids in zip(pieces, self.second.encode([p[1:] for p in pieces], num_threads=1))]
        raw, odd = [p.encode() for p in pieces], set()
        while True:
            ends = np.cumsum([*map(len, raw)])
            n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a_ids, b_ids))
            a, b = (np.fromiter(chain.from_iterable(ids), np.int64, int(n.sum())) for ids, n in ((a_ids, n_a), (b_ids, n_b)))
            ends_a, ends_b = np.cumsum(self.bytes_a.lengths[a]), np.cumsum(self.bytes_b.lengths[b])
            sizes = np.diff(ends, prepend=0)
            wrong = np.flatnonzero((sums(self.bytes_a.lengths[a], n_a) != sizes) | (sums(self.bytes_b.lengths[b], n_b) != sizes))
            if not len(wrong):
                whole = np.frombuffer(b"".join(raw), np.uint8)
                differs = (self.bytes_a.joined(a) != whole) | (self.bytes_b.joined(b) != whole)
                wrong = np.unique(np.searchsorted(ends, np.flatnonzero(differs), "right"))
            if not len(wrong):
                break
            for k in wrong.tolist():
                a_ids[k], b_ids[k], raw[k] = [], [], b""
                odd.add(k)

        # A group ends where tokens of both sides do; every piece ends one.
        closes_a, closes_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        last_a, last_b = np.flatnonzero(closes_a), np.flatnonzero(closes_b)
        in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        first_a, first_b = last_a + 1 - in_a, last_b + 1 - in_b
        links = in_a * in_b
        group = np.repeat(np.arange(len(links)), links)
        at = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
        pairs = (a[first_a[group] + at // in_b[group]] * self.width + b[first_b[group] + at % in_b[group]]).tolist()
        piece = np.searchsorted(ends, ends_a[last_a])
        groups = np.bincount(piece, minlength=len(pieces))
        cuts = np.cumsum(np.bincount(piece, links, len(pieces)).astype(np.int64), dtype=np.int64).tolist()

        # Both sides' ids in the order in which they are shown, each with the sign after it.
        order = np.argsort(np.concatenate([2 * np.repeat(np.arange(len(links)), in_a), 2 * np.repeat(np.arange(len(links)), in_b) + 1]), kind="stable")
        signs = np.concatenate([np.where(closes_a, ord("|"), ord(",")), np.where(closes_b, ord(";"), ord(","))])[order]
        ids = np.concatenate([a, b])[order]
        text, stops = self.numerals.joined(ids), np.cumsum(self.numerals.lengths[ids])
        text[stops - 1] = signs
        edges, text = np.concatenate([[0], stops])[np.cumsum(n_a + n_b)].tolist(), text.tobytes()
        self._shown += [text[i : max(i, j - 1)] for i, j in zip([0, *edges], edges)]
        groups[[*odd]] = -1
        self._sizes = np.concatenate([self._sizes, [n_a, n_b, groups]], 1)
        return [pairs[i:j] for i, j in zip([0, *cuts], cuts)]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
        """For each text n_a, n_b and n_groups, as three rows, and its groups as text; then its number of links, and all links' pairs."""
        # In the model's eyes SPACE is a space, so a text that has one isn't what its tokens spell.
        split = [_PIECE.findall(f" {t}") if t and SPACE not in t else [] for t in texts]
        numbers = self.table.numbers([*chain.from_iterable(split)])
        counts = np.array([len(p) for p in split], np.int64)
        odd = sums((self._sizes[2, numbers] < 0).astype(np.int64), counts) > 0
        if odd.any():
            numbers, counts = numbers[~np.repeat(odd, counts)], np.where(odd, 0, counts)
        shown, at, groups = self._shown, 0, []
        for n in counts.tolist():
            groups.append(b";".join([shown[i] for i in numbers[at : at + n].tolist()]))
            at += n
        links = self.table.lengths[numbers]
        sizes = np.stack([sums(row[numbers], counts) for row in self._sizes])
        return sizes, groups, sums(links, counts), gather(self.table.ids, self.table.starts[numbers], links)


def packed(values: np.ndarray, kind: type) -> bytes:
    return zstandard.compress(values.astype(kind).tobytes(), 3)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def pair_runs(pairs: np.ndarray, docs: np.ndarray, width: int) -> Iterator[dict]:
    """A run for each part: its pairs in order, each with its number of documents, and these with their links."""
    keys, links = np.unique(pairs.astype(np.uint64) << np.uint64(32) | docs.astype(np.uint64), return_counts=True)
    pairs, docs = (keys >> np.uint64(32)).astype(np.int64), keys & np.uint64(0xFFFFFFFF)
    part = part_of(pairs // width)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(PARTS + 1))
    for k, (start, end) in enumerate(zip(edges, edges[1:])):
        if start < end:
            rows = order[start:end]
            own = pairs[rows]
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            yield {
                "part": k, "pairs": packed(np.diff(own[first], prepend=0), np.int32), "n": packed(np.diff(np.append(first, len(own))), np.int32),
                "docs": packed(docs[rows], np.uint32), "links": packed(links[rows], np.uint32),
            }


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sums of the numbers that sorted runs have for each pair, in order, a page at a time."""
    heap = [(int(pairs[0]), k, 0) for k, (pairs, _) in enumerate(runs) if len(pairs)]
    heapify(heap)
    held, size, rest = [], 0, 0
    while heap:
        _, k, at = heappop(heap)
        pairs, n = runs[k]
        held.append((pairs[at : at + PAGE], n[at : at + PAGE]))
        size += len(held[-1][0])
        if at + PAGE < len(pairs):
            heappush(heap, (int(pairs[at + PAGE]), k, at + PAGE))
        if not heap or size > HELD + 2 * rest:
            pairs, of = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            n = np.bincount(of, np.concatenate([n for _, n in held])).astype(np.int64)
            # Pages to come hold no smaller pair than the first of the next one.
            done = np.searchsorted(pairs, heap[0][0]) if heap else len(pairs)
            yield pairs[:done], n[:done]
            held, size = [(pairs[done:], n[done:])], len(pairs) - done
            rest = size


def align_documents(
    spark: SparkSession, docs: DataFrame, first: str | None = None, second: str | None = None, show: bool = False
) -> DataFrame:
    """How the tokens of two vocabularies align in every row of `docs` (doc_id, text).

    first: a byte-level tokenizer's JSON file, which sees a space before the text; second: a SentencePiece model that
    adds one itself. Returns doc_id; n_a and n_b tokens; n_groups; n_links; n_best, the links whose pair is in as many
    documents as any pair of its first id; count_sum, over links, of the documents that have the pair linked; and
    groups_sha256, a digest of the groups as `a1,a2|b1;a3|b2,b3`, which column `groups` has if they are to be shown.
    Null and empty texts, and those that the tokens don't spell, have zeros and ''. Rows of one doc_id are a document each.
    """
    ship_package(spark)
    return settle(spark, "aligned-texts", lambda: _align_documents(spark, docs, first, second, show))


def _align_documents(spark: SparkSession, docs: DataFrame, first: str | None, second: str | None, show: bool) -> DataFrame:
    first, second = (spark.sparkContext.broadcast(read_bytes(spark, p)) for p in (
        first or tokenizer_file("byte_bpe_50k.json"), second or tokenizer_file("piece_bpe_32k.model")))
    width = sentencepiece.SentencePieceProcessor(model_proto=second.value).get_piece_size()
    fields = pa.schema([
        ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
        ("n_links", pa.int64()), ("groups", pa.string()), ("groups_sha256", pa.string()), ("part", pa.int32()), ("pairs", pa.binary()), ("n", pa.binary()), ("docs", pa.binary()), ("links", pa.binary()),
    ])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, place, held, size = TaskContext.get().partitionId() << 32, 0, [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            if size:
                pairs, of = (np.concatenate(x) for x in zip(*held))
                for run in pair_runs(pairs, of, width):
                    yield pa.RecordBatch.from_pylist([{"block": block, **run}], fields)

        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for row, end in byte_ranges(offsets, BLOCK_BYTES):
                with kept(("aligner", hash(first.value), hash(second.value)), lambda: Aligner(first.value, second.value)) as aligner:
                    sizes, groups, links, pairs = aligner.align(batch.column("text")[row:end].to_pylist())
                held.append((pairs, np.repeat(np.arange(place, place + end - row), links)))
                size += len(pairs)
                columns = {
                    "block": np.full(end - row, block), "place": np.arange(place, place + end - row), "doc_id": batch.column("doc_id")[row:end],
                    **dict(zip(("n_a", "n_b", "n_groups"), sizes)), "n_links": links, "groups": groups if show else [None] * len(groups),
                    "groups_sha256": [shown and hashlib.sha256(shown).hexdigest() for shown in groups],
                }
                yield pa.RecordBatch.from_arrays([
                    pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(end - row, f.type) for f in fields], schema=fields)
                place += end - row
                if size > RUN_LINKS:
                    yield from flush()
                    block, place, held, size = block + 1, 0, [], 0
        yield from flush()

    schema = "block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, groups_sha256 string, part int, pairs binary, n binary, docs binary, links binary"
    table = materialize(docs.select("doc_id", "text").mapInArrow(align, schema), spark, "alignment-runs")
    runs = table.where("part IS NOT NULL").select("part", "block", "pairs", "n", "docs", "links")
    size = sum(F.octet_length(c) for c in ("pairs", "n", "docs", "links"))
    parts = runs.groupBy("part").agg(F.ceil(F.sum(size) / TASK_BYTES).cast("int").alias("tasks"))
    runs = runs.join(parts, "part").withColumn("task", F.pmod(F.xxhash64("block"), "tasks").cast("int")).drop("tasks")

    def count(group: pa.Table) -> pa.Table:
        pages = [*merged([(np.cumsum(unpacked(p, np.int32), dtype=np.int64), unpacked(n, np.int32)) for p, n in zip(*_columns(group, "pairs", "n"))])]
        pairs, n = (np.concatenate(x) for x in zip(*pages))
        return pa.table({"part": np.full(len(pairs), group.column("part")[0].as_py(), np.int32), "pair": pairs, "count": n})

    counts = runs.select("part", "task", "pairs", "n").groupBy("part", "task").applyInArrow(count, "part int, pair long, count long")
    counts = counts.groupBy("part", "pair").agg(F.sum("count").alias("count"))
    counts = counts.join(parts, "part").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks")

    def give_back(group: pa.Table, counts: pa.Table) -> pa.Table:
        known, n = counts.column("pair").to_numpy(), counts.column("count").to_numpy()
        order = np.argsort(known)
        known, n = known[order], n[order]
        ids = known // width
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else ids
        best = n == np.repeat(np.maximum.reduceat(n, starts), np.diff(np.append(starts, len(n)))) if len(ids) else n
        out = []
        for pairs, each, docs, links in zip(*_columns(group, "pairs", "n", "docs", "links")):
            at = np.repeat(np.searchsorted(known, np.cumsum(unpacked(pairs, np.int32), dtype=np.int64)), unpacked(each, np.int32))
            docs, links = unpacked(docs, np.uint32), unpacked(links, np.uint32).astype(np.int64)
            sums = np.zeros((2, int(docs.max()) + 1), np.int64)
            np.add.at(sums[0], docs, links * best[at])
            np.add.at(sums[1], docs, links * n[at])
            out.append(sums)
        longs = pa.list_(pa.int64())
        return pa.table({"block": group.column("block"), "best": pa.array([s[0] for s in out], longs), "total": pa.array([s[1] for s in out], longs)})

    given = runs.groupBy("part", "task").cogroup(counts.groupBy("part", "task")).applyInArrow(give_back, "block long, best array<long>, total array<long>")

    def add_up(group: pa.Table) -> pa.Table:
        rows = [[a.values.to_numpy() for a in group.column(c)] for c in ("best", "total")]
        sums = np.zeros((2, max(map(len, rows[0]))), np.int64)
        for total, row in zip(sums, rows):
            for part in row:
                total[: len(part)] += part
        n = sums.shape[1]
        return pa.table({"block": np.full(n, group.column("block")[0].as_py()), "place": np.arange(n, dtype=np.int32), "n_best": sums[0], "count_sum": sums[1]})

    given = given.groupBy("block").applyInArrow(add_up, "block long, place int, n_best long, count_sum long")
    found = table.where("part IS NULL").join(given, ["block", "place"], "left")
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", none("n_best"), none("count_sum"), "groups_sha256", *(["groups"] if show else []))


def _columns(group: pa.Table, *names: str) -> list[Iterator[bytes]]:
    return [(v.as_buffer() for v in group.column(name)) for name in names]


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary align in every document, to move embeddings from one to the other."""
    return align_documents(spark, load_table(spark, folder, "documents"))
