"""Exact byte-pair encoding of texts, and decoding.

Encoding is a pass over a word's prefixes. Each prefix has exactly one possible
last token: the one that ends there, according to an automaton over the vocabulary,
and that merging would leave apart from the last token of what precedes it. Following
the last tokens back from the word's end gives its ids, without replaying merges.

The vocabulary is a tokenizer JSON file whose words end in a suffix. Special tokens
standing in a text keep their own ids; white space is dropped.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.files import read_bytes, tokenizer_file
from tessera.llm.kept import kept
from tessera.llm.pieces import HashedPieces, gather, sums
from tessera.llm.words import byte_ranges, distinct, text_blocks
from tessera.session import ship_package
from tessera.sources.tables import load_table

#: One character that stands for the end of a word; words hold no white space.
END = "\n"
NEVER = 1 << 60
#: What one worker remembers: answers about neighbouring tokens, and words.
MOST_PAIRS = 250_000
MOST_WORDS = 150_000
#: Ids decoded at once; a longer text is decoded alone, whole.
BLOCK_IDS = 1 << 16
#: Bytes of text whose ids and decoded texts are handed on together.
PART_BYTES = 1 << 18


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordEncoder:
    """Token ids of words under one vocabulary."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]

        def own(token: str) -> str:
            return token.removesuffix(suffix) + END if token.endswith(suffix) else token

        self.ids = {own(t): i for t, i in model["vocab"].items()}
        self.tokens = {i: t for t, i in self.ids.items()}
        self.sizes = {i: len(t) for t, i in self.ids.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(own(a), own(b)): n for n, (a, b) in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in self.rank}
        made = {token: self.rank[parts] for token, parts in self.halves.items()}
        if len(made) < len(self.rank) or any(max(made.get(a, -1), made.get(b, -1)) > n for (a, b), n in self.rank.items()):
            raise ValueError("each token must come from one merge, of tokens that earlier merges made")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._letters = byte_letters()
        self._endings = ahocorasick.Automaton()
        for token in self.ids:
            self._endings.add_word(token, (self.ids[token], len(token)))
        self._endings.make_automaton()
        self._edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self._apart: dict[int, bool] = {}
        self._known: dict[str, list[int]] = {}
        self.table = HashedPieces(lambda runs: map(self.encode_run, runs))

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at one end of a token while it grows, each with the rank of the merge that takes it in."""
        key = token, side
        if key not in self._edges:
            steps = [(token, NEVER)]
            if parts := self.halves.get(token):  # from there on, the steps are those of the part, and shared with it
                steps += [(parts[side], self.rank[parts]), *self._edge(parts[side], side)[1:]]
            self._edges[key] = steps
        return self._edges[key]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging makes these two tokens side by side, with no merge across their border.

        Merges run by rank, and those of one rank from left to right.
        """
        return not any(
            (rank := self.rank.get((a, b), NEVER)) < a_ends and rank <= b_ends and rank < NEVER
            for a, a_ends in self._edge(left, 1)
            for b, b_ends in self._edge(right, 0)
        )

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given as byte letters and END."""
        if (out := self._known.get(word)) is not None:
            return out
        last, apart, sizes, done = [-1] * (len(word) + 1), self._apart, self.sizes, -1
        for at, (token, size) in self._endings.iter(word):
            if at == done:  # this prefix has its last token
                continue
            if start := at + 1 - size:
                if (left := last[start]) < 0:
                    continue
                if (fits := apart.get(pair := left << 20 | token)) is None:
                    fits = apart[pair] = self.stay_apart(self.tokens[left], self.tokens[token])
                if not fits:
                    continue
            last[at + 1] = token
            done = at
        out, at = [], len(word)
        while at:
            out.append(last[at])
            at -= sizes[last[at]]
        out.reverse()
        if len(apart) > MOST_PAIRS:
            apart.clear()
        if len(self._known) > MOST_WORDS:
            self._known.clear()
        self._known[word] = out
        return out

    def _plain(self, text: str) -> list[int]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # each letter is lowered by itself, final or not
        out = []
        for word in self._words.findall(text.lower()):
            if not word.isascii() or not word.isprintable():
                word = "".join([self._letters[b] for b in word.encode()])
            out += self.encode_word(word + END)
        return out

    def encode_run(self, run: bytes) -> list[int]:
        """Ids of a run of text without ASCII white space."""
        text = run.decode()
        if self._special is None or not self._special.search(text):
            return self._plain(text)
        return [i for p in self._special.split(text) for i in ((self.special[p],) if p in self.special else self._plain(p))]

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for every text."""
        counts, ids = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
        for _, block in text_blocks(texts):
            hashes = block.word_hashes()
            shown, like = distinct(hashes)
            data, starts, ends = block.data.tobytes(), block.starts[shown].tolist(), block.ends[shown].tolist()
            numbers = self.table.numbers(hashes[shown], lambda i: data[starts[i] : ends[i]])[like]
            lengths = self.table.lengths[numbers]
            ids.append(gather(self.table.ids, self.table.starts[numbers], lengths))
            counts.append(sums(lengths, block.word_counts))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(ids)))


class Decoder:
    """Texts from ids: the tokens as the vocabulary writes them, one space between two."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        tokens = [f"{names[i]} ".encode() if i in names else b"" for i in range(max(names) + 1)]
        self.lengths = np.array([*map(len, tokens)])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: pa.Array) -> pa.Array:
        counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        parts = [self._decode(ids[a:b], counts[a:b]) for a, b in byte_ranges(np.concatenate([[0], np.cumsum(counts)]), BLOCK_IDS)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    def _decode(self, ids: pa.Array, counts: np.ndarray) -> pa.Array:
        flat = pc.fill_null(ids.flatten(), -1).to_numpy(zero_copy_only=False)
        known = (flat >= 0) & (flat < len(self.lengths))
        flat = np.where(known, flat, 0)
        lengths = np.where(known, self.lengths[flat], 0)
        letters, sizes = gather(self.letters, self.starts[flat], lengths), sums(lengths, counts)
        last = np.cumsum(sizes)[sizes > 0] - 1  # the space after each text's last token
        offsets = np.concatenate([[0], np.cumsum(sizes - (sizes > 0))]).astype(np.int32)
        return pa.Array.from_buffers(
            pa.string(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(letters, last))]
        )


def bpe_encode(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Token ids of a text column, as array<int>; nulls and texts without a word give an empty list."""
    ship_package(spark)
    content = spark.sparkContext.broadcast(read_bytes(spark, vocabulary))

    def encode(texts: pa.Array) -> pa.Array:
        with kept(("encoder", hash(content.value)), lambda: WordEncoder(content.value)) as encoder:
            return encoder.encode(texts)

    return F.arrow_udf(encode, "array<int>")(text)


def bpe_decode(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """Text of a column of token ids; ids that the vocabulary lacks are left out, and null gives ''."""
    ship_package(spark)
    content = spark.sparkContext.broadcast(read_bytes(spark, vocabulary))

    def decode(ids: pa.Array) -> pa.Array:
        with kept(("decoder", hash(content.value)), lambda: Decoder(content.value)) as decoder:
            return decoder.decode(ids)

    return F.arrow_udf(decode, "string")(ids)


def round_trip(batch: pa.RecordBatch, content: bytes) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, with `ids` and `decoded` filled in from `text`, about PART_BYTES of text at a time.

    Ids and decoded texts of a whole batch would take several times the memory of its texts.
    """
    text, ids, decoded = map(batch.schema.names.index, ("text", "ids", "decoded"))
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    for a, b in byte_ranges(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), PART_BYTES):
        columns = batch.slice(a, b - a).columns
        with kept(("encoder", hash(content)), lambda: WordEncoder(content)) as encoder:
            columns[ids] = encoder.encode(columns[text])
        with kept(("decoder", hash(content)), lambda: Decoder(content)) as decoder:
            columns[decoded] = decoder.decode(columns[ids])
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def encode_documents(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Documents with their token ids and what those decode to, in columns `ids` and `decoded`.

    Columns of those names are replaced. Each text is encoded once.
    """
    ship_package(spark)
    content = spark.sparkContext.broadcast(read_bytes(spark, vocabulary or tokenizer_file("word_bpe_49k.json")))
    rows = docs.withColumns({"ids": F.lit(None).cast("array<int>"), "decoded": F.lit(None).cast("string")})
    return rows.mapInArrow(lambda batches: (part for b in batches for part in round_trip(b, content.value)), rows.schema)


def document_token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document and SHA-256 of its ids and of its decoded text, to compare tokenizer versions."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(spark, docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
