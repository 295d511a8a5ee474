"""Benchmark decontamination: find and cut test-set passages in training text.

The items of a benchmark become one generalised suffix automaton over their
words. Documents stream through it; after each word it knows the longest
passage of any item that ends there. A match of ``WINDOW`` words, or of a whole
shorter item, is a hit."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read_corpus, written

WINDOW = 10
#: Items are collected in parts of about this many bytes. Each part gets its own automaton and pass over
#: the documents, one after the other, so that a task never holds more than one automaton.
PART_BYTES = 4_000_000
#: A document of which this share is benchmark text is dropped, not cut.
MAX_COVERAGE = 0.8

# A-Z become a-z, other ASCII signs than digits become spaces, all else stays.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                for c in range(256))
_WORD = re.compile(rb"[^ ]+")

MATCHES = T.StructType().add("n_words", T.LongType()).add(
    "spans", T.ArrayType(T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType()))).add(
    "items", T.ArrayType(T.StringType()))


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


class ItemAutomaton:
    """Suffix automaton of many items; its states know the items they occur in."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.words = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in items for w in words))}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.words[w] for w in words]) for item, words in items if words]
        for _, codes in coded:
            last = 0
            for c in codes:
                last = self._extend(last, c)
        self.owners: list[set[str]] = [set() for _ in self.next]
        self.whole: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for item, codes in coded:
            state = 0
            for c in codes:
                state = at = self.next[state][c]
                while at > 0 and item not in self.owners[at]:
                    self.owners[at].add(item)
                    at = self.link[at]
            if len(codes) < window:
                self.whole[state].append((len(codes), item))
        self.shortest = min((min(len(codes), window) for _, codes in coded), default=0)

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        self.link[state] = len(self.next) - 1
        return len(self.next) - 1

    def _extend(self, last: int, c: int) -> int:
        """Append a word to the item whose state is ``last``."""
        known = self.next[last].get(c)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is None:
            self.next.append({})
            self.link.append(0)
            self.length.append(self.length[last] + 1)
            new = len(self.next) - 1
        at = last
        while known is None and at >= 0 and c not in self.next[at]:
            self.next[at][c] = new
            at = self.link[at]
        if at < 0:
            return new
        old = self.next[at][c]
        if self.length[old] != self.length[at] + 1:
            split = self._copy(old, self.length[at] + 1)
            while at >= 0 and self.next[at].get(c) == old:
                self.next[at][c] = split
                at = self.link[at]
            old = split
        if known is not None:
            return old
        self.link[new] = old
        return new

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit word ranges (start, end), merged, and the items hit.

        A word that no item has ends every match, so only runs of known words
        that are as long as the shortest hit are streamed."""
        codes = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], codes >= 0, [False]]).astype(np.int8)))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= self.shortest:
                self._stream(codes[start:end].tolist(), start, spans, items)
        return spans, items

    def _stream(self, codes: list[int], start: int, spans: list[tuple[int, int]], items: set[str]) -> None:
        state = matched = 0
        for i, c in enumerate(codes, start + 1):
            while state and c not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if c not in self.next[state]:
                continue
            state, matched = self.next[state][c], matched + 1
            hit, at = 0, state
            if matched >= self.window:
                hit = matched
                while self.length[self.link[at]] >= self.window:
                    at = self.link[at]
                items |= self.owners[at]
            while at > 0:
                for length, item in self.whole[at]:
                    if length <= matched:
                        hit = max(hit, length)
                        items.add(item)
                at = self.link[at]
            if hit:
                first = i - hit
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, i))


def _matches(items: list[tuple[str, bytes]], window: int) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(items)

    def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ItemAutomaton([(i, normal_words(t)) for i, t in shared.value], window)
        for texts in batches:
            rows = []
            for text in texts.cast(pa.binary()):
                words = normal_words(text.as_py() or b"")
                spans, hit = automaton.match(words)
                rows.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans],
                             "items": sorted(hit)})
            yield pa.array(rows, _arrow_matches)

    # Else a filter on the matches would search every text once more, in Python workers of its own.
    return F.arrow_udf(matches, MATCHES).asNondeterministic()("text")


_span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_arrow_matches = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_span)), ("items", pa.list_(pa.string()))])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, result: str, window: int = WINDOW) -> DataFrame:
    """``docs`` with a struct column ``result``: ``n_words``, the hit word
    ranges ``spans`` (merged, end exclusive), their total ``n_hit``, and the
    ids of the ``items`` hit, as sorted strings.

    Null texts have no words, on either side. Items without an id are searched
    but not named (an empty id); repeated items count once per id."""
    known = benchmark.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.encode("text", "utf-8").alias("text"))
    size = known.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1
    found = []
    for part in range(parts):
        items = known.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).distinct().collect()
        found.append(f"{result}_{part}")
        docs = docs.withColumn(found[-1], _matches([(r.id, bytes(r.text)) for r in items], window))
        if parts > 1:
            docs = written(docs, "benchmark-matches")
    spans = F.array_sort(F.concat(*[F.col(c)["spans"] for c in found]))
    merged = spans if parts == 1 else _merged(spans)
    named = F.array_sort(F.array_distinct(F.filter(
        F.concat(*[F.col(c)["items"] for c in found]), lambda i: i != "")))
    n_hit = F.aggregate(merged, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return docs.withColumn(result, F.struct(
        F.col(found[0])["n_words"].alias("n_words"), merged.alias("spans"), n_hit.alias("n_hit"),
        named.alias("items"))).drop(*found)


def _merged(spans: Column) -> Column:
    """Join overlapping ranges of a sorted array."""
    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= s["start"]), F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))))
        ).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(spans, F.slice(spans, 1, 0), add)


@F.arrow_udf(T.StringType())
def _without_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Cut word ranges from texts; a row whose text is null stays null."""
    out = []
    for text, cuts in zip(texts.cast(pa.binary()), spans):
        text, cuts = text.as_py(), cuts.as_py()
        if text is not None:
            at = [m.span() for m in _WORD.finditer(text.translate(_NORMAL))]
            keep, end = [], 0
            for cut in cuts:
                keep.append(text[end:at[cut["start"]][0]])
                end = at[cut["end"] - 1][1]
            text = b"".join([*keep, text[end:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` with all benchmark passages cut out of ``text``.

    Documents that consist of benchmark text to more than ``max_coverage`` of
    their words are dropped. Untouched documents stay as they are."""
    hits = "__benchmark_text"
    found = find_benchmark_text(docs, benchmark, hits, window)
    hit = F.col(f"{hits}.n_hit") > 0
    kept = found.where(~hit | (F.col(f"{hits}.n_hit") <= max_coverage * F.col(f"{hits}.n_words")))
    cut = _without_words(F.when(hit, F.col("text")), F.col(f"{hits}.spans"))
    return kept.withColumn("text", F.coalesce(cut, "text")).select(*docs.columns)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_corpus(spark, base_dir, "benchmark"), "found")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))
