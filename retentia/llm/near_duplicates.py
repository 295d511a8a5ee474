"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority over the hashes of a document's word
shingles. Fingerprints that differ in at most ``RADIUS`` bits are linked, and
linked documents form a group.

Comparison is exact and tiled: fingerprints are xor-ed tile against tile with
numpy, sorted by their number of set bits, so that tiles whose numbers differ
by more than the radius are skipped. Only fingerprints that can be close meet
in a tile: the 64 bits are cut into five blocks, three differing bits leave at
least two blocks untouched, so each fingerprint is sent once for each of the
ten pairs of blocks. Crowded pairs are split into tile pairs of bounded size,
and a tile pair reports a spanning forest of its links, never all of them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import connected_components
from .tables import read_corpus, written

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 3
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
TILE = 256
#: Fingerprints that share a pair of blocks are compared in groups of at most twice this number.
GROUP = 1024


def fingerprint(text: bytes) -> int:
    """The SimHash of UTF-8 text; zero when it has no word.

    A-Z count as a-z, and words end at ASCII white space. Repeated shingles
    count as often as they occur; a text shorter than a shingle is one shingle."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < SHINGLE_WORDS:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


@F.arrow_udf(T.LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    values = [fingerprint(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
    return pa.array(np.array(values, np.uint64).view(np.int64))


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all close pairs would."""
    ones = np.bitwise_count(prints).astype(np.int16)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order]
    linked = np.zeros(len(prints), bool)
    for i in range(0, len(prints), TILE):
        rows = slice(i, i + TILE)
        for j in range(i, len(prints), TILE):
            if ones[j] - ones[rows][-1] > radius:
                break
            cols = slice(j, j + TILE)
            near = np.bitwise_count(prints[rows, None] ^ prints[None, cols]) <= radius
            if i == j:
                np.fill_diagonal(near, False)
            linked[rows] |= near.any(1)
            linked[cols] |= near.any(0)
    left, parents, children = prints[linked], [], []
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            near = np.bitwise_count(front[:, None] ^ left[None, :]) <= radius
            found = near.any(0)
            parents.append(front[near.argmax(0)[found]])
            front, left = left[found], left[~found]
            children.append(front)
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *parents]), np.concatenate([empty, *children])


def _links(radius: int) -> Column:
    def links(groups: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in groups:
            offsets = batch.offsets.to_numpy()
            values = batch.values.to_numpy(zero_copy_only=False).view(np.uint64)
            a, b, ends = [], [], [0]
            for start, end in zip(offsets[:-1], offsets[1:]):
                x, y = spanning_links(values[start:end], radius)
                a.append(x)
                b.append(y)
                ends.append(ends[-1] + len(x))
            pairs = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(v).view(np.int64) if v else [], pa.int64()) for v in (a, b)],
                names=["a", "b"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    link = T.StructType().add("a", T.LongType()).add("b", T.LongType())
    return F.arrow_udf(links, T.ArrayType(link))("prints")


def _block_keys(value: Column) -> Column:
    blocks = [F.shiftrightunsigned(value, at).bitwiseAND(F.lit((1 << width) - 1)) for at, width in BLOCKS]
    pairs = combinations(range(len(BLOCKS)), 2)
    return F.array(*[F.shiftleft(blocks[i], 13).bitwiseOR(blocks[j]).bitwiseOR(F.lit(k << 26))
                     for k, (i, j) in enumerate(pairs)])


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct ``print`` values within ``radius``
    bits (at most three) of each other."""
    if radius > RADIUS:
        raise ValueError(f"the block pairs find differences of up to {RADIUS} bits")
    keyed = prints.select("print", F.explode(_block_keys(F.col("print"))).alias("key"))
    crowds = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / GROUP).cast("int")
    own = F.pmod(F.xxhash64("print"), "tiles").cast("int")
    # A tile meets every other one of its crowd; each of these pairs holds both tiles whole.
    met = (keyed.join(crowds, "key").withColumn("tiles", tiles).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
           .where("tiles = 1 or other != own"))
    groups = met.groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return groups.select(F.explode(_links(radius)).alias("link")).select("link.a", "link.b").distinct()


def near_duplicate_groups(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``print`` and ``component_id``, the
    smallest doc_id of its group.

    Null text counts as empty; texts without a word share the fingerprint zero
    and so one group. Rows with a null doc_id take part and never name a group
    unless it has no other id. Repeated rows give repeated results."""
    prints = written(docs.select("doc_id", _fingerprints("text").alias("print")), "fingerprints")
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(fingerprint_links(nodes.select("print"), radius))
    classes = nodes.join(labels.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "label", F.coalesce("label", "print"))
    smallest = classes.groupBy("label").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "label").select("print", "component_id")
    return prints.join(classes, "print").select("doc_id", "print", "component_id")


def keep_one_of_each_group(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``docs`` without the rows whose group has a smaller doc_id.

    Rows that share a doc_id stay or go together; rows without one stay."""
    later = near_duplicate_groups(docs, radius).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
