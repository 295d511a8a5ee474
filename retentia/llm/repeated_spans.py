"""Removal of byte strings that an earlier document already has.

Every ``LENGTH``-byte string of a document that also starts in a document with
a smaller id is removed. Strings are compared exactly, by column-wise suffix
sorting: many short texts are sorted at once, one byte of each per round, from
the last byte to the first; each round updates the order and the common
prefixes of neighbours.

Which texts must be sorted together is decided by anchors. Among the 16-byte
grams of a string, the one with the smallest hash is its anchor; equal strings
have equal anchors at equal places. Only anchors that several documents share
are followed up, each by the bytes around it that a string can reach. Anchors
are dealt by hash into buckets whose number follows the size of the corpus.

Some anchors are crowded: ruled lines and passages that many documents have
would bring all their places together. Their strings are compared one by one
instead, first among neighbouring documents, so that of each string only the
smallest document there goes on to meet those from elsewhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read_corpus, written

LENGTH = 50
GRAM = 16
REACH = LENGTH - GRAM
STARTS = REACH + 1
WIDTH = 2 * REACH + GRAM
#: Bytes of text whose anchors share a bucket, on average.
BUCKET_BYTES = 48_000_000
#: The bytes around anchors are several times larger, and get so many times the buckets.
TEXT_BUCKETS = 6
#: An anchor with so many places among the documents of a batch is followed up without asking for others.
FREQUENT = 8
#: An anchor with more places than this is crowded.
CROWDED = 50_000
#: Strings of crowded anchors that are compared at a time.
STRINGS = 500_000


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and 64-bit hashes of the anchors of a text, in order, and how many strings each has.

    The upper half of the hashes chooses the anchors; ties go to the first gram."""
    n = len(text) - GRAM + 1
    if len(text) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    low, high = (np.ndarray((n,), "<u8", text, offset, (1,)) for offset in (0, 8))
    mixed = low * np.uint64(0x9E3779B97F4A7C15) ^ high * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x165667B19E3779F9)
    least = mixed >> np.uint64(32) << np.uint64(32) | np.arange(n, dtype=np.uint64)
    covered = 1
    while covered < STARTS:  # the minimum over ever longer runs of grams
        step = min(covered, STARTS - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    begins = _changes(least)
    at = (least[begins] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return at, mixed[at], np.diff(begins, append=len(least))


def _upper(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(32)).astype(np.uint32)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))


def repeated_starts(columns: np.ndarray, docs: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which ``LENGTH``-byte strings of each text a smaller document has too.

    ``columns`` holds the texts, a row for each byte position. Text i may start
    strings at positions ``first[i]`` to ``last[i]``. Returns, per text, a flag
    for each start."""
    n = len(docs)
    order, common = np.arange(n), np.zeros(n, np.int16)
    found = np.zeros((STARTS, n), bool)
    nobody = np.iinfo(np.int64).max
    for at in range(WIDTH - 1, -1, -1):
        bytes_ = columns[at][order]
        moved = np.argsort(bytes_, kind="stable")
        edges = np.append(_changes(bytes_[moved]), n)
        longer = np.zeros(n, np.int16)
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1:  # neighbours with the same byte: one more than the least between them before
                old = moved[a:b]
                longer[a + 1:b] = np.minimum.reduceat(common[:old[-1] + 1], old[:-1] + 1) + 1
        order, common = order[moved], longer
        if at < STARTS:
            starts = np.flatnonzero(common < LENGTH)
            may = (first[order] <= at) & (at <= last[order])
            owner = np.where(may, docs[order], nobody)
            smallest = np.repeat(np.minimum.reduceat(owner, starts), np.diff(np.append(starts, n)))
            found[at, order] = may & (docs[order] > smallest)
    return found.T


def _repeated(strings: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct string, and whether a smaller document has the string too."""
    _, same = np.unique(np.ascontiguousarray(strings).view(f"V{LENGTH}").ravel(), return_inverse=True)
    smallest = np.full(len(docs), np.iinfo(np.int64).max)
    np.minimum.at(smallest, same, docs)
    return same, docs > smallest[same]


def _chains(same: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each chain of equal strings of a document that overlap or touch.

    They are cut or kept together, and then cover all bytes between."""
    order = np.lexsort((starts, docs, same))
    s, d, at = same[order], docs[order], starts[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(at)), bool), (s[1:] != s[:-1]) | (d[1:] != d[:-1]) | (
        at[1:] > at[:-1] + LENGTH)]))
    return order[first], order[np.append(first[1:], len(at))[:len(first)] - 1]


def _dealt(hashes: np.ndarray, buckets: int, columns: dict[str, np.ndarray | None],
           steps: str = "", offset: int = 0) -> Iterator[pa.RecordBatch]:
    """One row per bucket, counted from ``offset``, with the values that belong
    there; a column that is None stays empty. Texts are ordered by hash, so that
    equal ones lie side by side and compress well; the column ``steps`` holds
    differences, which are small numbers."""
    buckets = (hashes % buckets).astype(np.int32) + np.int32(offset)
    nothing = {"text": b"", "hash": np.empty(0, np.int64)}
    order = np.argsort(buckets, kind="stable") if columns.get("text") is None else np.lexsort((hashes, buckets))
    for part in np.split(order, _changes(buckets[order])[1:]) if len(order) else []:
        row = {name: [nothing.get(name, np.empty(0, np.int32)) if v is None else
                      pa.compress(v[part].tobytes(), "zstd", asbytes=True) if v.ndim > 1 else v[part]]
               for name, v in columns.items()}
        if steps:
            row[steps] = [np.diff(row[steps][0], prepend=row[steps][0].dtype.type(0))]
        yield pa.RecordBatch.from_pydict({"bucket": pa.array([buckets[part[0]]], pa.int32()), **row})


def _evenly(n: int, buckets: int) -> np.ndarray:
    """Buckets for n values that may go anywhere."""
    return np.arange(n) * buckets // max(n, 1)


def _joined(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


_LONGS, _INTS = T.ArrayType(T.LongType()), T.ArrayType(T.IntegerType())


def _shared_anchors(docs: DataFrame, buckets: int, crowded: int) -> DataFrame:
    """``doc_id`` and ``anchors``, the positions of anchors that other documents
    have. The row without a doc_id lists the upper halves of the hashes of crowded
    anchors instead; others that share one are compared as if they were crowded.

    An anchor that is frequent in a batch only sends its count to its bucket."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(t or b"")[:2] for t in batch["text"].cast(pa.binary()).to_pylist()]
            if found:
                at, hashes = (np.concatenate(v) for v in zip(*found))
                at, ids = at.astype(np.int32), np.repeat(
                    batch["doc_id"].to_numpy(zero_copy_only=False), [len(p) for p, _ in found])
                ordered = np.sort(hashes)
                edges = _changes(ordered)
                sizes = np.diff(edges, append=len(ordered))
                frequent, counts = ordered[edges][sizes >= FREQUENT], sizes[sizes >= FREQUENT]
                known = _among(hashes, frequent)
                yield from _dealt(frequent, buckets, {"hash": frequent.view(np.int64), "doc": counts, "at": None})
                yield from _dealt(_evenly(known.sum(), buckets), buckets, {
                    "hash": None, "doc": ids[known], "at": at[known]}, steps="at")
                yield from _dealt(hashes[~known], buckets, {
                    "hash": hashes[~known].view(np.int64), "doc": ids[~known], "at": at[~known]}, steps="at")

    def shared(table: pa.Table) -> pa.Table:
        counted, settled = (pc.equal(pc.list_value_length(table[c]), 0) for c in ("at", "hash"))
        frequent, counts = (_joined(table.filter(counted), c) for c in ("hash", "doc"))
        frequent, same = np.unique(frequent, return_inverse=True)
        busy = _upper(frequent[np.bincount(same, counts, len(frequent)) > crowded].astype(np.int64)).view(np.int32)
        done, table = table.filter(settled), table.filter(pc.invert(pc.or_(counted, settled)))
        hashes, ids, at = _joined(table, "hash"), _joined(table, "doc"), _positions(table)
        order = np.lexsort((at, ids, hashes))
        hashes, ids, at = hashes[order], ids[order], at[order]
        edges = _changes(hashes)
        sizes = np.diff(np.append(edges, len(hashes)))
        many = np.repeat((ids[edges] != ids[edges + sizes - 1]) | _among(hashes[edges], frequent), sizes)
        return pa.table({
            "doc_id": pa.chunked_array([ids[many], _joined(done, "doc"), pa.nulls(len(busy), pa.int64())], pa.int64()),
            "at": np.concatenate([at[many], _positions(done), busy]).astype(np.int32)})

    parts = docs.mapInArrow(cut, T.StructType().add("bucket", T.IntegerType()).add(
        "hash", _LONGS).add("doc", _LONGS).add("at", _INTS))
    found = parts.groupBy("bucket").applyInArrow(shared, T.StructType().add("doc_id", T.LongType()).add(
        "at", T.IntegerType()))
    return written(found.groupBy("doc_id").agg(F.collect_list("at").alias("anchors")), "shared-anchors")


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in an ordered array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _positions(table: pa.Table) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int32), *(np.cumsum(steps.values.to_numpy()) for steps in table["at"])])


def _compared(strings: list[tuple[np.ndarray, np.ndarray, np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows for strings of crowded anchors, given with documents and starts:
    ranges to remove, without text, and what documents from elsewhere may have."""
    texts, docs, starts = (np.concatenate(v) for v in zip(*strings))
    same, repeated = _repeated(texts, docs)
    gone, left = np.flatnonzero(repeated), np.flatnonzero(~repeated)
    first, last = (gone[k] for k in _chains(np.zeros(len(gone)), docs[gone], starts[gone]))
    yield from _dealt(_evenly(len(first), buckets), buckets, {
        "text": None, "doc": docs[first], "at": starts[first], "size": starts[last]}, offset=buckets)
    first, last = (left[k] for k in _chains(same[left], docs[left], starts[left]))
    words = np.ascontiguousarray(texts[first, :48]).view("<u8") * _FACTORS
    yield from _dealt(np.bitwise_xor.reduce(words ^ words >> np.uint64(29), axis=1) >> np.uint64(20), buckets, {
        "text": texts[first], "doc": docs[first], "at": starts[first], "size": starts[last]}, offset=buckets)


_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def _dealt_texts(docs: DataFrame, crowded: np.ndarray, buckets: int) -> DataFrame:
    """The texts to compare, by ``bucket``: from 0 the bytes around anchors, from
    ``buckets`` on single strings, whose ``size`` is the last start of a chain."""
    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, strings, waiting = [], [], 0
            for doc, text, at in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(),
                                     batch["anchors"].to_pylist()):
                every, values, counts = anchors(text)
                at = np.intersect1d(at, every)
                nth = np.searchsorted(every, at)
                busy = _among(_upper(values[nth]), crowded)
                if busy.any():
                    single = np.zeros(len(every), bool)
                    single[nth[busy]] = True
                    starts = np.flatnonzero(np.repeat(single, counts)).astype(np.int32)
                    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), LENGTH)
                    for k in range(0, len(starts), STRINGS):
                        some = starts[k:k + STRINGS]
                        strings.append((windows[some], np.full(len(some), doc), some))
                        waiting += len(some)
                        if waiting >= STRINGS:
                            yield from _compared(strings, buckets)
                            strings, waiting = [], 0
                    at, nth = at[~busy], nth[~busy]
                padded = np.frombuffer(bytes(REACH) + text + bytes(REACH), np.uint8)
                places.append((np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[at], np.full(len(at), doc),
                               at.astype(np.int32), np.full(len(at), len(text), np.int32), values[nth]))
            if strings:
                yield from _compared(strings, buckets)
            if places:
                texts, ids, ats, sizes, hashes = (np.concatenate(v) for v in zip(*places))
                yield from _dealt(hashes, buckets, {"text": texts, "doc": ids, "at": ats, "size": sizes})

    return docs.mapInArrow(surroundings, T.StructType().add("bucket", T.IntegerType()).add("text", T.BinaryType())
                           .add("doc", _LONGS).add("at", _INTS).add("size", _INTS))


def _repeats(docs: DataFrame, crowded: np.ndarray, buckets: int) -> DataFrame:
    """``doc_id`` and its removed ranges, ``starts`` and ``ends``, which may overlap."""
    def repeats(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        single = key[0].as_py() >= buckets
        settled = pc.equal(pc.binary_length(table["text"]), 0)
        done, table = table.filter(settled), table.filter(pc.invert(settled))
        ids, at, size = (_joined(table, c).astype(np.int64) for c in ("doc", "at", "size"))
        width = LENGTH if single else WIDTH
        columns, filled = np.empty((len(ids), width) if single else (width, len(ids)), np.uint8), 0
        for text, docs_ in zip(table["text"], table["doc"]):
            n = len(docs_)
            part = np.frombuffer(pa.decompress(text.as_buffer(), n * width, "zstd"), np.uint8).reshape(-1, width)
            (columns if single else columns.T)[filled:filled + n] = part
            filled += n
        if single:
            hit = _repeated(columns, ids)[1]
            start, end = at, size + LENGTH
        else:
            found = repeated_starts(columns, ids, REACH - at, REACH - at + size - LENGTH)
            hit = found.any(1)
            start = at - REACH + found.argmax(1)
            end = at + LENGTH - found[:, ::-1].argmax(1)
        return pa.table({name: np.concatenate([new[hit], old.astype(np.int64)]) for name, new, old in (
            ("doc_id", ids, _joined(done, "doc")), ("start", start, _joined(done, "at")),
            ("end", end, _joined(done, "size") + LENGTH))})

    spans = _dealt_texts(docs, crowded, buckets).groupBy("bucket").applyInArrow(
        repeats, T.StructType().add("doc_id", T.LongType()).add("start", T.LongType()).add("end", T.LongType()))
    return spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


_CUT = T.StructType().add("n_removed", T.LongType()).add("n_spans", T.LongType()).add("kept", T.BinaryType())


@F.arrow_udf(_CUT)
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, cuts in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        kept, end, count = [], -1, 0
        for cut in cuts or ():
            if cut["start"] > end:
                kept.append(text[max(end, 0):cut["start"]])
                count += 1
            end = max(end, cut["end"])
        rows.append(None if text is None else {
            "kept": (left := b"".join([*kept, text[max(end, 0):]])), "n_removed": len(text) - len(left),
            "n_spans": count})
    return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept``, the bytes left.

    Null text counts as empty. Cuts fall between bytes, so ``kept`` is binary.
    Rows that share a doc_id are no earlier than each other; rows without one
    are left whole and take nothing from others. Anchors with more than
    ``crowded`` places are compared string by string, with the same result."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named, nameless = texts.where("doc_id is not null"), texts.where("doc_id is null")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-size // BUCKET_BYTES) or 1
    shared = _shared_anchors(named, buckets, crowded)
    busy = shared.where("doc_id is null").first()
    busy = np.sort(np.array(busy["anchors"] if busy else [], np.int32).view(np.uint32))
    spans = _repeats(named.join(shared, "doc_id"), busy, TEXT_BUCKETS * buckets)
    cut = _without(F.when(F.col("spans").isNotNull(), F.col("text")), F.col("spans"))
    # Both joins deal the same rows by doc_id, so the texts are shuffled once.
    found = named.join(spans, "doc_id", "left").unionByName(nameless, allowMissingColumns=True)
    return found.withColumn("cut", cut).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        _or_zero("cut.n_removed").alias("n_removed"), _or_zero("cut.n_spans").alias("n_spans"),
        F.coalesce("cut.kept", F.encode("text", "utf-8")).alias("kept"))


def _or_zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0).cast("long"))


def repeated_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document keeps after removing what earlier ones already have."""
    kept = remove_repeats(read_corpus(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
