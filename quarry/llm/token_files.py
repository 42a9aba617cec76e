"""Token ids in compressed binary segments.

Documents are written in ``doc_id`` order. A segment holds whole documents
and cuts their ids into blocks; every block starts its model afresh and has a
checksum, so damage stays within one block. Segments are binary rows of
Parquet files, which Spark commits whole on any storage.

A range coder spends few bits on ids that were predicted well. Three
predictions share the interval of each id: the id that last followed the two
ids before it (order 2), the id that last followed the one before it (order
1), and the frequencies of the segment (order 0). How much of the interval
orders 2 and 1 get adapts to how often they were right. All blocks of a
segment advance together, one numpy step for each position.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import batches, encoder
from quarry.llm.text import NO_ID, id_or_lowest

MAGIC = b"QTI4"
BLOCK = 512           # ids in a block
SEGMENT = 4_000_000   # ids after which a segment is closed, at the end of a batch of documents
SLOTS = 9             # bits of a block's prediction tables
TOTAL = 24            # bits of an id's interval
SHARE = 22            # bits of the most that each of orders 2 and 1 may get

U = np.uint64
WORD = U(1 << 32)
UNKNOWN = 65535       # marks empty table entries, so this id is never predicted by its context


class _Model:
    """Predictions of all blocks of a segment at one position."""

    def __init__(self, blocks: int, frequencies: np.ndarray):
        self.rows = np.arange(blocks)
        self.before = self.last = np.zeros(blocks, np.uint32)
        # Two tables for each block, of order 2 and of order 1.
        self.table = np.full(2 * blocks << SLOTS, UNKNOWN, np.uint16)
        self.offsets = np.arange(2 * blocks).reshape(2, blocks) << SLOTS
        self.trust = np.full((2, blocks), 1 << (SHARE - 3), np.int32)
        self.frequencies = frequencies.astype(np.int32)
        self.starts = (np.cumsum(frequencies) - frequencies).astype(np.int32)
        self.mixed = np.empty((2, blocks), np.uint32)

    def predict(self):
        """Where each block's interval turns from order 2 to 1 and to 0, and the width of one count of order 0."""
        order_2, order_1 = self.mixed
        np.multiply(self.last, np.uint32(2654435761), out=order_1)
        np.multiply(self.before, np.uint32(2246822519), out=order_2)
        order_2 += order_1
        self.mixed >>= np.uint32(32 - SLOTS)
        self.slots = self.offsets + self.mixed
        self.guess = self.table.take(self.slots)
        # A context not yet seen gets nothing, nor does order 1 when it repeats order 2.
        self.known = self.guess != UNKNOWN
        self.known[1] &= self.guess[1] != self.guess[0]
        self.first, self.second = self.known * self.trust
        self.second += self.first
        self.unit = ((1 << TOTAL) - self.second) >> 16
        return self.first, self.second, self.unit

    def learn(self, ids):
        """Begin and width of the ids' parts of the interval; the next prediction builds on these ids."""
        short = ids.astype(np.uint16)
        right = self.guess == short
        right &= self.known
        begin = self.starts.take(ids)
        begin *= self.unit
        begin += self.second
        width = self.frequencies.take(ids)
        width *= self.unit
        np.copyto(begin, self.first, where=right[1])
        np.copyto(width, self.second - self.first, where=right[1])
        np.copyto(begin, 0, where=right[0])
        np.copyto(width, self.first, where=right[0])
        change = right.astype(np.int32)
        change <<= SHARE
        change -= self.trust
        change >>= 4
        change *= self.known
        self.trust += change
        np.maximum(self.trust, 64, out=self.trust)
        for slots in self.slots:
            self.table[slots] = short
        self.before, self.last = self.last, short.astype(np.uint32)
        return begin.astype(U), width.astype(U)


def _move_on(low, span):
    """Shift blocks whose span ran short by 32 bits, which leaves room for at least one more id.

    A span that reaches over the next multiple of 2**32 is cut there, so the
    leading 32 bits are settled. Returns these blocks and their leading bits.
    """
    rows = np.flatnonzero(span < WORD)
    lows = low[rows]
    rest = lows & (WORD - U(1))
    low[rows] = rest << U(32)
    span[rows] = np.minimum(span[rows], WORD - rest) << U(32)
    return rows, lows >> U(32)


def _frequencies(ids: np.ndarray, vocabulary: int) -> np.ndarray:
    """Counts scaled to a sum of 2**16, at least 1 for every id that occurs."""
    counts = np.bincount(ids, minlength=vocabulary).astype(np.int64)
    present = np.flatnonzero(counts)
    scaled = np.zeros_like(counts)
    scaled[present] = 1 + counts[present] * ((1 << 16) - len(present)) // counts.sum()
    scaled[counts.argmax()] += (1 << 16) - scaled.sum()
    return scaled


def pack(ids: np.ndarray) -> bytes:
    """One segment of ids below 2**16; :func:`unpack` is its inverse."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return MAGIC + struct.pack("<QII", 0, 0, 0)
    frequencies = _frequencies(ids, int(ids.max()) + 1)
    # The last block is filled up with the commonest id; the length tells them apart.
    padded = np.full(blocks * BLOCK, frequencies.argmax(), np.uint16)
    padded[:n] = ids
    steps = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    model = _Model(blocks, frequencies)
    low, span = np.zeros(blocks, U), np.full(blocks, (1 << 64) - 1, U)
    out, at = np.zeros((blocks, BLOCK + 2), "<u4"), np.zeros(blocks, np.int64)
    for now in steps:
        model.predict()
        begin, width = model.learn(now.astype(np.int64))
        span >>= U(TOTAL)
        low += begin * span
        span *= width
        rows, settled = _move_on(low, span)
        out[rows, at[rows]] = settled
        at[rows] += 1
    for _ in range(2):
        out[model.rows, at] = low >> U(32)
        at += 1
        low <<= U(32)
    sums = np.array([zlib.crc32(row.astype("<u4").tobytes()) for row in padded.reshape(blocks, BLOCK)], "<u4")
    used = np.flatnonzero(frequencies)
    head = zlib.compress(used.astype("<u2").tobytes() + frequencies[used].astype("<u4").tobytes())
    return b"".join([MAGIC, struct.pack("<QII", n, len(used), len(head)), head, at.astype("<u4").tobytes(),
                     sums.tobytes(), *(row[:k].tobytes() for row, k in zip(out, at))])


def unpack(data: bytes) -> np.ndarray:
    """The ids of a segment; a damaged block raises ``ValueError`` with its number."""
    if data[:4] != MAGIC:
        raise ValueError("not a segment of token ids")
    n, used, size = struct.unpack_from("<QII", data, 4)
    if not n:
        return np.zeros(0, np.int64)
    blocks, at = -(-n // BLOCK), 20 + size
    head = zlib.decompress(data[20:at])
    present = np.frombuffer(head, "<u2", used).astype(np.int64)
    frequencies = np.zeros(int(present.max()) + 1, np.int64)
    frequencies[present] = np.frombuffer(head, "<u4", used, 2 * used)
    owner = np.repeat(np.arange(len(frequencies)), frequencies)
    lengths = np.frombuffer(data, "<u4", blocks, at).astype(np.int64)
    sums = np.frombuffer(data, "<u4", blocks, at + 4 * blocks)
    coded = np.frombuffer(data, "<u4", int(lengths.sum()), at + 8 * blocks).astype(U)
    ends = np.cumsum(lengths)
    read = ends - lengths
    model = _Model(blocks, frequencies)
    low, span, code = np.zeros(blocks, U), np.full(blocks, (1 << 64) - 1, U), np.zeros(blocks, U)
    for _ in range(2):
        code = code << U(32) | coded[read]
        read += 1
    steps = np.empty((BLOCK, blocks), np.uint16)
    for step in steps:
        first, second, unit = model.predict()
        span >>= U(TOTAL)
        value = np.minimum((code - low) // span, U((1 << TOTAL) - 1)).astype(np.int32)
        # A damaged block may point beyond the counts; its checksum tells in the end.
        now = owner.take(((value - second) / unit).astype(np.int64), mode="clip")
        np.copyto(now, model.guess[1], where=value < second)
        np.copyto(now, model.guess[0], where=value < first)
        np.minimum(now, len(frequencies) - 1, out=now)
        begin, width = model.learn(now)
        low += begin * span
        span *= np.maximum(width, U(1))
        rows, _ = _move_on(low, span)
        code[rows] = code[rows] << U(32) | coded[np.minimum(read[rows], len(coded) - 1)]
        read[rows] += 1
        step[:] = now
    ids = np.ascontiguousarray(steps.T)
    for k, row in enumerate(ids):
        if zlib.crc32(row.astype("<u4").tobytes()) != sums[k]:
            raise ValueError(f"block {k} is damaged")
    return ids.reshape(-1)[:n]


def write_tokens(docs: DataFrame, definition: str, path: str, end_id: int = 0) -> None:
    """Encode each text, add ``end_id`` and write all ids to the new folder ``path``.

    Documents go in ascending ``doc_id`` order, null first; rows of one id are
    ordered by their text's hash. A null or empty text leaves only ``end_id``.
    A tokenizer of more than 65,536 ids raises ``ValueError`` before anything is written.
    """
    if max(encoder(definition).tokenizer.get_vocab().values(), default=0) >= 1 << 16:
        raise ValueError("token files hold ids below 65,536; this tokenizer has more")
    ordered = (docs.select(id_or_lowest().alias("doc_id"),
                           F.coalesce("text", F.lit("")).alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"))

    def segments(frames):
        tokenizer, part = encoder(definition), TaskContext.get().partitionId()
        keys, found, lengths, number = [], [], [], 0

        def close():
            stream = np.concatenate(found)
            return pd.DataFrame({"part": [part], "segment": [number], "doc_ids": [np.concatenate(keys)],
                                 "lengths": [np.concatenate(lengths)], "n_ids": [len(stream)], "ids": [pack(stream)]})

        for frame in frames:
            for a, b in batches(frame["text"]):
                ids, ends = tokenizer.encode(frame["text"].iloc[a:b].tolist())
                keys.append(frame["doc_id"].to_numpy()[a:b])
                found.append(np.insert(ids, ends[1:], end_id))
                lengths.append(np.diff(ends) + 1)
                if sum(map(len, found)) >= SEGMENT:
                    yield close()
                    keys, found, lengths, number = [], [], [], number + 1
        if found:
            yield close()

    ordered.select("doc_id", "text").mapInPandas(
        segments, "part int, segment int, doc_ids array<long>, lengths array<long>, n_ids long, ids binary"
    ).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a folder: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it. The checksum covers the
    document's ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    # Parts are summed first, so no window holds all segments.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).selectExpr(
        "part", "sum(n) over (order by part) - n as part_start")
    starts = files.select("part", "segment", "n_ids").selectExpr(
        "part", "segment", "sum(n_ids) over (partition by part order by segment) - n_ids as within")
    starts = starts.join(parts, "part").selectExpr("part", "segment", "part_start + within as first")

    def documents(frames):
        for frame in frames:
            for row in frame.itertuples():
                data = memoryview(unpack(row.ids).astype("<u4").tobytes())
                ends = np.cumsum(row.lengths)
                begins = ends - row.lengths
                yield pd.DataFrame({
                    "part": row.part, "segment": row.segment,
                    "doc_id": row.doc_ids, "before": begins, "n_tokens": row.lengths,
                    "ids_crc32": [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begins, ends)]})

    found = files.select("part", "segment", "doc_ids", "lengths", "ids").mapInPandas(
        documents, "part int, segment int, doc_id long, before long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "segment"]).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
