"""Ranked lexical search: the best documents for each of many queries.

The terms of a document that queries ask for are counted once and stored. The
impacts of a document's terms then fold into a short sketch: each coordinate
holds the largest impact of the terms hashed to it. Looking a query's terms up
in a sketch can only overstate its score, so the sketches of a batch give upper
bounds for all queries at once. Documents are scored exactly from the highest
bound down, until no bound reaches the worst of the best scores found."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .decontamination import normal_words
from .tables import read_corpus, written

BEST = 50
#: Coordinates of a document's sketch.
WIDTH = 2048
#: Queries are answered in blocks of about this many bytes of text, one after the other.
BLOCK_BYTES = 500_000
#: Bounds held at once: documents times queries.
BOUNDS = 2_000_000
#: Best rows of an item are merged in this many parts first.
MERGE_PARTS = 64

COUNTS = T.StructType().add("n", T.LongType()).add("terms", T.ArrayType(T.IntegerType())).add(
    "counts", T.ArrayType(T.LongType()))


def _term_counts(vocabulary: list[bytes]) -> Column:
    """Number of terms of a text, and which terms of the vocabulary it has how often."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    def term_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number = {term: i for i, term in enumerate(shared.value)}.get
        for texts in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in texts.cast(pa.binary()):
                words = normal_words(text.as_py() or b"")
                found = Counter(map(number, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms += found.keys()
                counts += found.values()
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], names=["n", "terms", "counts"])

    return F.arrow_udf(term_counts, COUNTS)("text")


class BestDocuments:
    """The best documents of each query among those seen, found batch by batch.

    ``queries`` lists the terms of each query by number, ``weights`` the weight
    of every term."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, best: int = BEST, width: int = WIDTH):
        self.queries, self.weights, self.best, self.width = queries, weights, best, width
        self.place = np.arange(len(weights)) * 2654435761 % (1 << 32) * width >> 32
        self.lookup = np.zeros((width, len(queries)))
        for q, terms in enumerate(queries):
            np.add.at(self.lookup[:, q], self.place[terms], weights[terms])
        self.wanted = np.zeros(len(weights), np.int64)
        self.ids = [np.empty(0, np.int64) for _ in queries]
        self.scores = [np.empty(0, np.int64) for _ in queries]

    def add(self, ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Take in documents: the terms of document i lie between ``ends[i]`` and ``ends[i + 1]``."""
        step = max(1, BOUNDS // max(len(self.queries), self.width))
        for start in range(0, len(ids), step):
            stop = min(start + step, len(ids))
            part = slice(ends[start], ends[stop])
            sketches = np.zeros((stop - start, self.width))
            row = np.repeat(np.arange(stop - start), np.diff(ends[start:stop + 1]))
            np.maximum.at(sketches, (row, self.place[terms[part]]), impacts[part])
            bounds = sketches @ self.lookup
            for q in range(len(self.queries)):
                self._rescore(q, start, bounds[:, q], ids, ends, terms, impacts)

    def _least(self, q: int) -> int:
        """A score below this cannot be among the best any more."""
        return self.scores[q][-1] if len(self.scores[q]) == self.best else 1

    def _rescore(self, q: int, start: int, bounds: np.ndarray, ids: np.ndarray, ends: np.ndarray,
                 terms: np.ndarray, impacts: np.ndarray) -> None:
        rows = np.flatnonzero(bounds >= self._least(q))
        if not len(rows):
            return
        rows = rows[np.argsort(-bounds[rows])]
        asked = self.queries[q]
        self.wanted[asked] = self.weights[asked]
        for some in range(0, len(rows), self.best):
            docs = rows[some:some + self.best]
            docs = docs[bounds[docs] >= self._least(q)]
            if not len(docs):
                break
            docs = docs + start
            sizes = ends[docs + 1] - ends[docs]
            firsts = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(ends[docs] - firsts, sizes)
            exact = np.add.reduceat(self.wanted[terms[at]] * impacts[at], firsts)
            scores = np.concatenate([self.scores[q], exact[exact > 0]])
            found = np.concatenate([self.ids[q], ids[docs][exact > 0]])
            order = np.lexsort((found, -scores))[:self.best]
            self.ids[q], self.scores[q] = found[order], scores[order]
        self.wanted[asked] = 0


def _impacts(counts: np.ndarray, sizes: np.ndarray, documents: int, length: int) -> np.ndarray:
    """What each term adds per unit of weight: grows with its count, less in long documents."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * (50 + 50 * sizes * documents // length))


def _search_block(docs: DataFrame, items: dict[int | None, set[bytes]], best: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = sorted(set().union(*items.values()))
    number = {term: i for i, term in enumerate(vocabulary)}
    queries = [np.array(sorted(number[t] for t in terms), np.int64) for terms in items.values()]
    counted = written(docs.select("doc_id", _term_counts(vocabulary).alias("found")).where("found.n > 0").select(
        "doc_id", "found.*"), "term-counts")
    documents, length = counted.agg(F.count("*"), F.sum("n")).first()
    weights = np.full(len(vocabulary), 0, np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * r["count"] + 1)))
    shared = spark.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = BestDocuments(*shared.value, best)
        for batch in batches:
            ids, sizes, terms, counts = batch.columns
            ends = terms.offsets.to_numpy().astype(np.int64) - terms.offsets[0].as_py()
            each = np.repeat(sizes.to_numpy(), np.diff(ends))
            found.add(ids.to_numpy(), ends, terms.flatten().to_numpy(),
                      _impacts(counts.flatten().to_numpy(), each, documents, length))
        for q, (ids, scores) in enumerate(zip(found.ids, found.scores)):
            yield pa.record_batch([pa.array(np.full(len(ids), q)), pa.array(ids), pa.array(scores)],
                                  names=["query", "doc_id", "score"])

    hits = counted.where("doc_id is not null and size(terms) > 0").select("doc_id", "n", "terms", "counts")
    found = hits.mapInArrow(search, "query long, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))
    for keys in (["query", "part"], ["query"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        found = found.withColumn("part", part).withColumn("rank", rank).where(F.col("rank") <= best)
    names = spark.createDataFrame(list(enumerate(items)), "query long, item_id long")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents of each item: ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``, equal scores by doc_id.

    Rare terms weigh more, and a term's repeats count less and less. Only
    scores above 0 are ranked. Rows that share an item_id (or have none) are
    one item with the terms of all their texts; null texts have no terms.
    Documents without an id count in the statistics but are not returned;
    repeated ones are ranked as often as they occur."""
    texts = items.where("text is not null").select("item_id", F.encode("text", "utf-8").alias("text")).distinct()
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    answers = []
    for block in range(blocks):
        terms: dict[int | None, set[bytes]] = {}
        for r in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms.setdefault(r.item_id, set()).update(normal_words(bytes(r.text)))
        answer = _search_block(docs, terms, best)
        answers.append(answer if blocks == 1 else written(answer, "search-results"))
    found = answers[0]
    for answer in answers[1:]:
        found = found.union(answer)
    return found


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item."""
    return search_documents(read_corpus(spark, base_dir, "documents").select("doc_id", "text"),
                            read_corpus(spark, base_dir, "benchmark"))
