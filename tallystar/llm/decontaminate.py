"""Finding and removing benchmark passages in training documents.

The benchmark items become one generalised suffix automaton over words.  Each
document streams through it word by word while the length of the longest match
ending at the current word is tracked; wherever that length reaches a window,
the window's words are part of a leaked passage.

Items are dealt into blocks of bounded size, and a task has the automaton of one
block at a time.  So its memory depends on the number of documents not at all, and on the
benchmark only by its plain text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.llm.arrow import SLICE_BYTES, read_table, with_columns
from tallystar.llm.words import folded, folded_words
from tallystar.session import new_run_root

WINDOW = 10
MAX_COVERAGE = 0.5
BLOCK_WORDS = 200_000

_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.StructType([
        T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


class PassageAutomaton:
    """Generalised suffix automaton of benchmark items, with the windows that count as leaks."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        texts = []
        for name, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in folded_words(text)]
            if ids:
                texts.append((name, ids))
        for _, ids in texts:
            state = 0
            for word in ids:
                state = self._extend(state, word)
        self.shortest = min((min(window, len(ids)) for _, ids in texts), default=0)
        self._mark(texts, window)

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A copy of `target` that holds only what is reached from `state` and its suffixes."""
        copy = self._state(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.step[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def _mark(self, texts: list[tuple[str | None, list[int]]], window: int) -> None:
        """Note at each state which windows end there, and its nearest suffix with such a note."""
        self.windows: list[dict[int, set]] = [{} for _ in self.length]
        for name, ids in texts:
            size, state = min(window, len(ids)), 0
            for position, word in enumerate(ids):
                state = self.step[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if position + 1 >= size:
                    self.windows[state].setdefault(size, set()).add(name)
        self.marked = [-1] * len(self.length)
        for state in sorted(range(len(self.length)), key=self.length.__getitem__):
            if self.windows[state]:
                self.marked[state] = state
            elif self.link[state] >= 0:
                self.marked[state] = self.marked[self.link[state]]

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged spans of leaked words as (first, past the last), and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set = set()
        if not self.shortest or len(words) < self.shortest:
            return spans, items
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        # A window lies inside a run of words that the benchmark knows.
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False])).astype(np.int8)))
        for begin, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= self.shortest].tolist():
            self._stream(ids[begin:end].tolist(), begin, spans, items)
        return spans, items

    def _stream(self, ids: list[int], offset: int, spans: list, items: set) -> None:
        step, link, length, marked = self.step, self.link, self.length, self.marked
        state = matched = 0
        for position, word in enumerate(ids, offset + 1):
            while word not in step[state]:
                state = link[state]
                matched = length[state]
            state = step[state][word]
            matched += 1
            at = marked[state]
            while at >= 0:
                for size, names in self.windows[at].items():
                    if size <= matched:
                        items |= names
                        begin = position - size
                        while spans and spans[-1][1] >= begin:
                            begin = min(begin, spans.pop()[0])
                        spans.append((begin, position))
                at = marked[link[at]] if link[at] >= 0 else -1


def _blocks(items: DataFrame, block_words: int):
    """The items in blocks of about `block_words` words, one at a time."""
    kept = items.select(F.col("item_id").cast("string").alias("name"),
                        F.col("text").cast("binary").alias("text")).where("text is not null")
    size = kept.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = math.ceil(size / 6 / block_words)
    for block in range(count):
        part = kept.where(F.pmod(F.xxhash64("name", "text"), F.lit(count)) == block)
        yield [(row.name, bytes(row.text)) for row in part.toLocalIterator()]


def _sent_blocks(spark: SparkSession, items: DataFrame, block_words: int) -> list:
    return [spark.sparkContext.broadcast(block) for block in _blocks(items, block_words)]


class _Search:
    """Searches texts for all items, one block of them after the other."""

    def __init__(self, blocks: list, window: int):
        self.blocks, self.window, self.only = blocks, window, None

    @property
    def slice_bytes(self) -> int:
        """With several blocks each slice of texts builds their automata anew, so slices are larger."""
        return SLICE_BYTES if len(self.blocks) < 2 else 16 * SLICE_BYTES

    def _automata(self) -> Iterator[PassageAutomaton]:
        if len(self.blocks) == 1:
            self.only = self.only or PassageAutomaton(self.blocks[0].value, self.window)
            yield self.only
        else:
            for block in self.blocks:
                yield PassageAutomaton(block.value, self.window)

    def search(self, texts: list[bytes | None]) -> Iterator[tuple[int, list[tuple[int, int]], set]]:
        """For each text its number of words, the merged spans of leaked words, and the items they come from."""
        found: list[tuple[list, set]] = [([], set()) for _ in texts]
        for automaton in self._automata():
            for text, (spans, items) in zip(texts, found, strict=True):
                own, names = automaton.search(folded_words(text or b""))
                spans += own
                items |= names
        for text, (spans, items) in zip(texts, found, strict=True):
            yield len(folded_words(text or b"")), _union(spans), items

    def __call__(self, texts: list[bytes | None]) -> list[list]:
        rows = [(count, [{"begin": a, "end": b} for a, b in spans], sorted(name for name in items if name is not None))
                for count, spans, items in self.search(texts)]
        return [list(column) for column in zip(*rows, strict=True)]


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Documents with the words that benchmark items share with them.

    Adds `n_words`, `hit_spans` (separate word ranges in order, first and past the
    last) and `items` (sorted ids as strings).  A window is `window` consecutive words
    of an item, or the whole item if it is shorter.  A null or empty text has no
    words; null item texts match nothing, and items with a null id count as
    leaks without being named.  Repeated items and repeated documents are
    treated each on its own.
    """
    search = _Search(_sent_blocks(docs.sparkSession, items, block_words), window)
    return with_columns(docs, _FOUND, "text", search, search.slice_bytes)


_CLEANED = T.StructType([T.StructField("_clean", T.StringType()), T.StructField("_share", T.DoubleType())])


class _Clean(_Search):
    """The text without leaked passages, null if it has none, and their share of its words."""

    def __call__(self, texts: list[bytes | None]) -> list[list]:
        cleaned: list[str | None] = []
        shares = []
        for text, (count, spans, _) in zip(texts, self.search(texts), strict=True):
            shares.append(sum(b - a for a, b in spans) / count if spans else 0.0)
            cleaned.append(_cut(text, folded_words(text), spans).decode("utf-8", "replace") if spans else None)
        return [cleaned, shares]


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap as one."""
    ranges: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if ranges and begin <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
        else:
            ranges.append((begin, end))
    return ranges


def _cut(text: bytes, words: list[bytes], ranges: list[tuple[int, int]]) -> bytes:
    """The text without the bytes from the first to the last word of each range."""
    flat, at, number, kept, done = folded(text), 0, 0, [], 0
    for begin, end in ranges:
        while number < begin:
            at = flat.index(words[number], at) + len(words[number])
            number += 1
        first = flat.index(words[begin], at)
        while number < end:
            at = flat.index(words[number], at) + len(words[number])
            number += 1
        kept.append(text[done:first])
        done = at
    return b"".join([*kept, text[done:]])


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                    max_coverage: float = MAX_COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Documents without benchmark passages, in the columns they came with.

    Spans of leaked words are cut out of the text, again if the cut joins words
    into another passage.  Documents in which items cover more than `max_coverage`
    of the words are dropped.  `n_chars`, where present, is set
    to the new length.  Texts without a hit stay as they are, null included.
    """
    spark, columns = docs.sparkSession, docs.columns
    clean = _Clean(_sent_blocks(spark, items, block_words), window)
    if not clean.blocks:
        return docs
    done = []
    while not done or not docs.isEmpty():
        path = new_run_root(spark, "clean-texts")
        checked = with_columns(docs, _CLEANED, "text", clean, clean.slice_bytes)
        # What a cut leaves may be short, so only the first search judges the coverage.
        checked.where(F.lit(bool(done)) | (F.col("_share") <= max_coverage)).write.parquet(path)
        checked = spark.read.parquet(path)
        done.append(checked.where("_share = 0").select(*columns))
        docs = checked.where("_share > 0").withColumn("text", F.col("_clean"))
        if "n_chars" in columns:
            docs = docs.withColumn("n_chars", F.length("text").cast("long"))
        docs = docs.select(*columns)
    return reduce(DataFrame.unionAll, done)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and which items leaked."""
    found = find_passages(read_table(spark, folder, "documents").select("doc_id", "text"),
                          read_table(spark, folder, "benchmark"))
    hits = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"))
