"""Stretches of text in which the same words come again and again, one period after another.

A run is a stretch of words in which words one period apart are the same. A suffix automaton holds all
substrings of a text; its suffix links form a tree, and on the path from a prefix up to the root stand all
its suffixes. Word by word, that path gets the place reached as the last occurrence of its suffixes. It
had been marked before in segments, each with one earlier place. Where the distance to that place is within the
length of the segment's longest suffix, the text has just repeated itself: a square, which grows into a run.
A link-cut tree finds and recolours the segments, few per word on average.

Only stretches covered by repeated word sequences can hold a run. Comparing hashes finds those first, so that
text without repetition never gets to the automaton.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import WHITE, TextBlock, distinct, mix, shingle_hashes, text_blocks
from tessera.session import ship_package


class SuffixAutomaton:
    """All substrings of a sequence: for each state its longest string's length, its suffix link, and each prefix's state.

    State 1 is the empty string, 0 is none.
    """

    def __init__(self, words: list[int]):
        self.length, self.link, self.prefixes = [0, 0], [0, 0], []
        length, link, moves = self.length, self.link, [{}, {}]
        last = 1
        for word in words:
            state = len(length)
            length.append(length[last] + 1)
            link.append(1)
            moves.append({})
            at = last
            while at and word not in moves[at]:
                moves[at][word] = state
                at = link[at]
            if at:
                to = moves[at][word]
                if length[to] > length[at] + 1:
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[to])
                    moves.append(moves[to].copy())
                    while at and moves[at].get(word) == to:
                        moves[at][word] = copy
                        at = link[at]
                    link[to] = to = copy
                link[state] = to
            self.prefixes.append(state)
            last = state


class LastPlaces:
    """A tree whose paths to the root are marked with a place, all nodes of a path at once.

    Nodes with one mark that hang together downwards form a splay tree by depth. Its root has the mark, and as
    its parent the node above the topmost one.
    """

    def __init__(self, parents: list[int]):
        self.up, self.place = parents.copy(), [0] * len(parents)
        self.above, self.below = [0] * len(parents), [0] * len(parents)

    def _raise(self, node: int) -> None:
        """Make `node` the root of its splay tree."""
        up, above, below = self.up, self.above, self.below
        top = node
        while (parent := up[node]) and (above[parent] == node or below[parent] == node):
            top, grand = parent, up[parent]
            if grand and (above[grand] == parent or below[grand] == parent):
                self._turn(parent if (above[grand] == parent) == (above[parent] == node) else node)
                top = grand
            self._turn(node)
        if top != node:
            self.place[node] = self.place[top]

    def _turn(self, node: int) -> None:
        up, above, below = self.up, self.above, self.below
        parent = up[node]
        grand = up[parent]
        if above[parent] == node:
            child = above[parent] = below[node]
            below[node] = parent
        else:
            child = below[parent] = above[node]
            above[node] = parent
        if child:
            up[child] = parent
        up[parent], up[node] = node, grand
        if above[grand] == parent:
            above[grand] = node
        elif below[grand] == parent:
            below[grand] = node

    def mark(self, node: int, place: int) -> list[tuple[int, int]]:
        """Mark the path from `node` to the root. Returns the segments it had: the lowest node, and the mark, 0 if none."""
        found, lower, at = [], 0, node
        while at:
            self._raise(at)
            before = self.place[at]
            found.append((at, before))
            if self.below[at]:
                self.place[self.below[at]] = before
            self.below[at] = lower
            lower, at = at, self.up[at]
        self.place[lower] = place
        self._raise(node)
        return found


def periodic_runs(words: list[int], least: int = 12) -> list[tuple[int, int, int]]:
    """All runs of at least `least` words and two periods, as (start, length, smallest period), by start, then period."""
    automaton = SuffixAutomaton(words)
    places, length, n = LastPlaces(automaton.link), automaton.length, len(words)
    ends: dict[int, int] = {}  # by period, where its last run ends
    runs = []
    for i, state in enumerate(automaton.prefixes):
        for node, place in places.mark(state, i + 1):
            period = i + 1 - place
            if place and period <= length[node] and ends.get(period, 0) <= i:
                start, end = i - period, i + 1
                while start >= 0 and words[start] == words[start + period]:
                    start -= 1
                while end < n and words[end] == words[end - period]:
                    end += 1
                ends[period] = end
                if end - start - 1 >= least:
                    runs.append((start + 1, end - start - 1, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repeated_stretches(hashes: np.ndarray, texts: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Ranges of words that hold all runs of at least `least` words; texts: the text of each word.

    In a run, each word lies in a sequence of least / 2 words that comes again within the run.
    """
    size = max(1, least // 2)
    if len(hashes) < least:
        return []
    grams = shingle_hashes(hashes, size)
    of, at = texts, np.flatnonzero(texts[: len(grams)] == texts[size - 1 :])
    covered = len(hashes) + 1
    while True:
        _, kind = distinct(mix(grams[at] ^ mix(of[at].astype(np.uint64))))
        at = at[np.bincount(kind)[kind] > 1] if len(at) else at
        steps = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(steps, at, 1)
        np.add.at(steps, at + size, -1)
        inside = np.cumsum(steps[:-1]) > 0
        opens = inside & np.concatenate([[True], ~inside[:-1] | (of[1:] != of[:-1])])
        of = np.where(inside, np.cumsum(opens), 0)
        starts = np.flatnonzero(opens)
        lengths = np.bincount(of, minlength=len(starts) + 1)[1:]
        at = at[lengths[of[at] - 1] >= least]
        if inside.sum() == covered or not len(at):
            return [(a, a + n) for a, n in zip(starts.tolist(), lengths.tolist()) if n >= least] if len(at) else []
        covered = inside.sum()


def _runs_of(block: TextBlock, least: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, with starts as word numbers."""
    hashes, texts = block.word_hashes(), block.text_of_word()
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(block))]
    for start, end in repeated_stretches(hashes, texts, least):
        text = texts[start]
        first = start - int(block.first_word[text])
        found[text] += [(s + first, n, p) for s, n, p in periodic_runs(distinct(hashes[start:end])[1].tolist(), least)]
    return found


def _collapsed(block: TextBlock, runs: list[list[tuple[int, int, int]]]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words with one space between, each run cut to its first period, as bytes, and the length of each text."""
    data, solid, keep = block.data.copy(), ~WHITE[block.data], np.ones(len(block.starts), bool)
    for first, each in zip(block.first_word.tolist(), runs):
        for start, length, period in each:
            keep[first + start + period : first + start + length] = False
    for word in np.flatnonzero(~keep).tolist():
        solid[block.starts[word] : block.ends[word]] = False
    kept, texts = np.flatnonzero(keep), block.text_of_word()
    more = kept[:-1][texts[kept[:-1]] == texts[kept[1:]]]  # words with another one after them, so white space, too
    solid[block.ends[more]] = True
    data[block.ends[more]] = ord(" ")
    sizes = np.bincount(texts[kept], block.ends[kept] - block.starts[kept], len(block)) + np.bincount(texts[more], minlength=len(block))
    return data[solid], sizes.astype(np.int64)


def text_runs(spark: SparkSession, text: Column, least: int = 12) -> Column:
    """The runs of a text column, and the text without their repeats.

    Returns struct<runs: array<struct<start, length, period>>, collapsed: string>. A run has at least `least` words and
    two periods, is as long as its period allows, and tells its smallest one; start is a word number from 0, runs go by
    start, then period. `collapsed` has the words that no run repeats, one space between. Null and empty texts have
    no run and ''. A text is handled by one task, which takes about half a kilobyte for each word of its repeated stretches.
    """
    ship_package(spark)

    def find(texts: pa.Array) -> pa.Array:
        runs, letters, sizes = [], [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)]
        for _, block in text_blocks(texts):
            runs += (found := _runs_of(block, least))
            for out, part in zip((letters, sizes), _collapsed(block, found)):
                out.append(part)
        offsets = pa.py_buffer(np.cumsum(np.concatenate(sizes)).astype(np.int32))
        collapsed = pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, pa.py_buffer(np.concatenate(letters))])
        numbers = np.array([n for each in runs for run in each for n in run], np.int64).reshape(-1, 3)
        fields = pa.StructArray.from_arrays([pa.array(c) for c in numbers.T], ["start", "length", "period"])
        edges = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(edges, fields), collapsed], ["runs", "collapsed"])

    return F.arrow_udf(find, "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string")(text)


def run_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text): its runs counted, the longest one, and digests of all and of the collapsed text.

    Of runs equally long the first counts, then that with the smaller period. exponent_milli is length by period in thousandths.
    """
    found = text_runs(spark, F.col("text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    docs = docs.select("doc_id", found.alias("found")).select("doc_id", "found.runs", "found.collapsed").withColumn("most", longest)
    return docs.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("most.s")).alias("start"), F.col("most.n").alias("length"),
        (-F.col("most.p")).alias("period"), F.floor(1000 * F.col("most.n") / -F.col("most.p")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
