"""Learned text quality: logistic regression over hashed word n-grams.

Weights are learned with follow-the-regularised-leader updates on a bounded
sample of labelled documents; every document is then scored with one sparse
dot product between its n-gram counts and the weights."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read_corpus, written

#: Letters (any non-ASCII byte counts as one), digits and runs of other signs are words.
WORD = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")
BUCKETS = 1 << 18
#: At most this many labelled documents are learned from.
SAMPLE_ROWS = 20_000
EPOCHS = 3
#: Mean n-gram weights are multiplied by this, so that a few strong n-grams can decide.
SCALE = 20.0
ALPHA, BETA, L1, L2 = 0.2, 1.0, 0.0005, 0.001


def ngram_buckets(text: bytes) -> np.ndarray:
    """Buckets of all words and word pairs of a whole text.

    A pair of equal words has one bucket, whichever word it is: repetition
    itself is a sign of quality."""
    words = np.fromiter(map(crc32, WORD.findall(text)), np.uint32)
    pairs = words[:-1] * np.uint32(0x9E3779B1) ^ (words[1:] + np.uint32(0x7F4A7C15))
    pairs[words[:-1] == words[1:]] = 1
    grams = np.concatenate([words, pairs])
    return (grams ^ grams >> np.uint32(15)) & np.uint32(BUCKETS - 1)


@F.arrow_udf(T.BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    """The buckets of each text as 32-bit integers, then as many weighted counts
    as 32-bit floats; the last bucket is the bias."""
    found = []
    for text in texts.cast(pa.binary()):
        own, counts = np.unique(ngram_buckets(text.as_py() or b""), return_counts=True)
        values = np.append(counts * (SCALE / max(1, counts.sum())), 1.0)
        found.append(np.append(own, BUCKETS).astype("<i4").tobytes() + values.astype("<f4").tobytes())
    return pa.array(found, pa.binary())


class Learner:
    """Follow-the-regularised-leader updates, one example at a time."""

    def __init__(self, state: bytes | None = None):
        self.z, self.n = np.frombuffer(state).reshape(2, -1).copy() if state else np.zeros((2, BUCKETS + 1))

    def state(self) -> bytes:
        return self.z.tobytes() + self.n.tobytes()

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2))

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w, root = self.weights(at), np.sqrt(self.n[at])
        p = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35)))
        g = (p - label) * x
        self.n[at] += g * g
        self.z[at] += g - (np.sqrt(self.n[at]) - root) / ALPHA * w


def _epoch(examples: DataFrame, state: bytes | None) -> bytes | None:
    """Learn from all examples once, in order, in one task that keeps none of them."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(state)
        for batch in batches:
            for features, label in zip(*batch.columns):
                half = len(data := features.as_buffer()) // 2
                learner.learn(np.frombuffer(data[:half], "<i4"), np.frombuffer(data[half:], "<f4"), label.as_py())
        yield pa.RecordBatch.from_pydict({"state": [learner.state()]})

    learned = examples.coalesce(1).mapInArrow(learn, T.StructType().add("state", T.BinaryType())).first()
    return bytes(learned.state) if learned else state


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, which is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn_weights(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Learn from at most ``sample_rows`` labelled documents outside the
    held-out third, chosen by a hash of their id.

    Labels other than 0 and 1 are ignored. Texts are hashed where they lie;
    one task then learns from their sparse counts, whose number does not
    depend on the corpus."""
    sample = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", "label", _features("text").alias("features"))
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("features")]
    examples = written(rows.repartition(1).sortWithinPartitions(*order).select("features", "label"), "examples")
    state = None
    for _ in range(EPOCHS):
        state = _epoch(examples, state)
    return Learner(state).weights().astype(np.float32)


def quality_score(weights: np.ndarray) -> Column:
    """The probability, from column ``text``, that a document is good. Null
    text counts as empty, whose score is the bias alone."""
    shared = SparkSession.active().sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> pa.Array:
        w = shared.value
        logits = np.full(len(texts), w[-1], np.float64)
        for i, text in enumerate(texts.cast(pa.binary())):
            if len(at := ngram_buckets(text.as_py() or b"")):
                logits[i] += SCALE * w[at].mean(dtype=np.float64)
        return pa.array(1 / (1 + np.exp(-np.clip(logits, -35, 35))))

    return F.arrow_udf(score, T.DoubleType())("text")


def drop_poor_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` whose score is at least ``least``, all columns kept."""
    return docs.where(quality_score(learn_weights(docs, labels)) >= least)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, with the documents held out from learning marked."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    score = quality_score(learn_weights(docs, read_corpus(spark, base_dir, "labels")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
