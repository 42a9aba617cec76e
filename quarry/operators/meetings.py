"""Sums over all that two ids have in common, without a row for each time they meet.

Ids meet under keys: two businesses under every user who rated both. As rows, the meetings of a
key grow with the square of its ids. Here ids are dense integers dealt out to blocks, and
:func:`by_block` sends the ids of a key once to each block that has one of them. A block then holds all that its
own ids meet, and :class:`Meetings` adds up one id at a time. What is shuffled
grows with the rows times the number of blocks at most, and is compressed: most of it are small numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Meetings of one id that are added up at once.
STEP = 2_000_000
# Bytes of rows that are packed together.
PACKED = 64_000_000


def block_count(n_rows: int, coarse: int = 8) -> int:
    """Blocks for so many (key, id) rows: a larger input gets more blocks and larger ones."""
    return max(16, isqrt(n_rows) // coarse)


def packed(rows: DataFrame, choose: Callable | None = None) -> DataFrame:
    """(block, packed): the rows of each block as compressed Arrow tables, for :func:`unpacked`.

    ``choose`` gets each batch of rows and returns what is to be packed.
    """
    def pack(batches):
        held = []
        for batch in chain(batches, [None]):
            held += [] if batch is None else [choose(batch) if choose else batch]
            if not held or batch is not None and sum(x.nbytes for x in held) < PACKED:
                continue
            table, held = pa.Table.from_batches(held), []
            block = table["block"].to_numpy()
            order = np.argsort(block, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(order) else []:
                out = pa.BufferOutputStream()
                part = table.drop_columns("block").take(pa.array(at)).combine_chunks()
                with pa.ipc.new_stream(out, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_table(part)
                yield pa.record_batch([pa.array(block[at[:1]], pa.int32()), pa.array([out.getvalue().to_pybytes()])], ["block", "packed"])

    return rows.withColumn("block", F.col("block").cast("int")).mapInArrow(pack, "block int, packed binary")


def unpacked(rows: pa.Table) -> pa.Table:
    """The rows of a block; without any there are no columns either."""
    parts = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in rows["packed"]]
    return pa.concat_tables(parts) if parts else pa.table({})


def neighbours(batch: pa.RecordBatch, width: int, ends: np.ndarray) -> pa.RecordBatch:
    """(block, id array) without ids below the ``width`` ids of the block, and from its entry in ``ends`` on."""
    starts, ids = flat(batch["id"])
    block, length = batch["block"].to_numpy(), np.diff(starts)
    ids = ids.to_numpy(zero_copy_only=False)
    near = (ids >= np.repeat(block * width, length)) & (ids < np.repeat(ends[block], length))
    kept = np.concatenate([[0], np.cumsum(near, dtype=np.int32)])[starts]
    lists = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), pa.array(ids[near]))
    return pa.record_batch([batch["block"], lists], ["block", "id"]).filter(pa.array(np.diff(kept) > 1))


def by_block(rows: DataFrame, keys: Sequence[str], blocks: int, values: Sequence[str] = (),
             width: int = 0, ends: np.ndarray | None = None) -> DataFrame:
    """The ids of a key, for each block that has one of them: packed (id array, arrays of ``values``).

    ``rows`` has the key columns and an integer ``id``. With a ``width``, a block has so many consecutive
    ids instead of every so many-th, and gets only their :func:`neighbours`.
    """
    place = (lambda x: F.floor(x / width).cast("int")) if width else (lambda x: x % blocks)
    # Rows take less room on their way than the lists that tasks would make of them beforehand.
    met = (rows.select(*{*keys, "id", *values}).repartition(*keys).groupBy(*keys).agg(F.collect_list(F.struct("id", *values)).alias("all"))
           .where(F.size("all") > 1)
           .select(F.array_distinct(F.transform("all", lambda x: place(x["id"]))).alias("to"),
                   *[F.col(f"all.{name}").alias(name) for name in ("id", *values)]))
    return packed(met.select(F.explode("to").alias("block"), "id", *values),
                  (lambda batch: neighbours(batch, width, ends)) if width else None)


def flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Where each list begins, with the end of the last, and the values of all lists."""
    lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
    values = pc.list_flatten(lists)
    return np.concatenate([[0], np.cumsum(lengths)]), (
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values)


def stretches(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions of several stretches, one after the other."""
    return np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())


class Meetings:
    """Whom the ids of one block meet, from the block's rows of :func:`by_block`."""

    def __init__(self, rows: pa.Table, block: int, blocks: int, width: int = 0):
        self.rows = unpacked(rows)
        if not self.rows.num_columns:
            self.rows = pa.table({"id": pa.array([], pa.list_(pa.int32()))})
        self.starts, ids = flat(self.rows["id"])
        self.ids = ids.to_numpy(zero_copy_only=False)
        own = np.flatnonzero((self.ids // width if width else self.ids % blocks) == block)
        self.own = own[np.argsort(self.ids[own], kind="stable")]
        self.sorted = self.ids[self.own]
        self.span = int(self.ids.max()) + 1 if len(self.ids) else 0

    def members(self) -> np.ndarray:
        """The block's ids that meet any other."""
        return np.unique(self.sorted)

    def positions(self, member: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the member and, beside them, of all under the same keys."""
        at = self.own[np.searchsorted(self.sorted, member):np.searchsorted(self.sorted, member, "right")]
        row = np.searchsorted(self.starts, at, "right") - 1
        length = self.starts[row + 1] - self.starts[row]
        return np.repeat(at, length), stretches(self.starts[row], length)

    def of(self, member: int, weigh: Callable | None = None) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """All ids under the member's keys, itself included, in order; the number of keys that each shares; sums.

        ``weigh`` gets the positions of the member and, beside them, of those it meets, and
        returns the values to sum.
        """
        at = self.own[np.searchsorted(self.sorted, member):np.searchsorted(self.sorted, member, "right")]
        row = np.searchsorted(self.starts, at, "right") - 1
        begin, length = self.starts[row], self.starts[row + 1] - self.starts[row]
        ends = np.cumsum(length)
        few = len(at) == 0 or ends[-1] <= STEP and ends[-1] * 8 < self.span
        count, sums, first = None, [], 0
        while count is None or first < len(at):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + STEP))) if len(at) else 0
            size = length[first:last]
            place = stretches(begin[first:last], size)
            found = self.ids[place]
            if few:
                names, found = np.unique(found, return_inverse=True)
            width = len(names) if few else self.span
            parts = [np.bincount(found, minlength=width)]
            if weigh:
                parts += [np.bincount(found, w, minlength=width) for w in weigh(np.repeat(at[first:last], size), place)]
            count, *sums = parts if count is None else [a + b for a, b in zip([count, *sums], parts)]
            first = last
        if few:
            return names, count, sums
        names = np.flatnonzero(count)
        return names, count[names], [s[names] for s in sums]
