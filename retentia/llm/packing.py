"""Best-fit packing of tokenised documents into training sequences.

The plan is made from the histogram of lengths, not from documents: best-fit
decreasing places whole groups of equal pieces at once. The plan says which
slots the first, second, ... piece of each length takes; pieces are ranked
within their length and look their slot up."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read_corpus, written
from .tokens import WordEncoder, tokenizer_json

CAPACITY = 4096
END_ID = 1
#: Each length is ranked in this many parts, so that no single one lands in one task.
RANK_PARTS = 1024


def _pieces(definition: str, capacity: int) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(definition)

    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, end = WordEncoder(shared.value), np.uint32(END_ID).tobytes()
        for texts in batches:
            lengths, sums, offsets = [], [], [0]
            for text in texts:  # one at a time: a batch may hold many long texts
                ids = encoder.encode(text.as_py() or "") + end
                for start in range(0, len(ids), 4 * capacity):
                    part = ids[start:start + 4 * capacity]
                    lengths.append(len(part) // 4)
                    sums.append(crc32(part))
                offsets.append(len(lengths))
            rows = pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                                              names=["length", "ids_crc32"])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    piece = T.StructType().add("length", T.LongType()).add("ids_crc32", T.LongType())
    return F.arrow_udf(pieces, T.ArrayType(piece))("text")


def plan_sequences(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over a histogram of lengths.

    Returns rows (length, first rank, first sequence, pieces per sequence,
    offset), sorted: from the first rank on, pieces of that length fill the
    sequences one after the other."""
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of equally filled sequences (first, number)
    slots, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        fits = sorted((free for free in room if free >= length), reverse=True)
        while left:
            if fits:
                free = fits[-1]
                first, number = room[free].pop()
                if not room[free]:
                    del room[free]
                    fits.pop()
            else:
                free, first, number = capacity, sequences, left
            each = min(free // length, left)
            used = min(number, left // each)
            if free == capacity:
                number = used
                sequences += used
            if number > used:
                room.setdefault(free, []).append((first + used, number - used))
                if not fits or fits[-1] != free:
                    fits.append(free)
            slots.append((length, rank, first, each, capacity - free))
            rank += used * each
            left -= used * each
            if rest := free - each * length:
                room.setdefault(rest, []).append((first, used))
                if rest >= length:
                    fits = sorted({*fits, rest}, reverse=True)
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def _slots(plan: np.ndarray) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(plan)

    def slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        plan = shared.value
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        row = plan[np.searchsorted(plan[:, 0] << 44 | plan[:, 1], length << 44 | rank, side="right") - 1]
        nth = rank - row[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * length)],
            names=["sequence_id", "offset"])

    slot = T.StructType().add("sequence_id", T.LongType()).add("offset", T.LongType())
    return F.arrow_udf(slots, slot)("length", "rank")


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 in column ``rank``."""
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_PARTS)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return parted.withColumn("nth", F.row_number().over(own)).join(starts, ["length", "part"]).withColumn(
        "rank", F.col("first") + F.col("nth") - 1)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of each document: ``doc_id``, ``piece``, ``start`` and
    ``length`` in the document's ids, ``ids_crc32``, and its place, ``offset``
    in ``sequence_id``.

    A document is its ids and an end id; null text counts as empty, which
    leaves the end id. Only documents longer than ``capacity`` are cut, into
    full pieces and a rest. Repeated rows are packed as often as they occur."""
    cut = docs.select("doc_id", F.posexplode(_pieces(tokenizer_json(tokenizer), capacity)).alias("piece", "of"))
    pieces = written(cut.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                                "of.length", "of.ids_crc32"), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placed = _ranked(pieces).withColumn("slot", _slots(plan_sequences(histogram, capacity)))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "slot.sequence_id", "slot.offset")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in sequences of 4096 tokens."""
    return pack_documents(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))
