"""Exact duplicates found by comparing whole texts in radix tries.

Texts go to partitions by length and content hash. Each partition owns its
texts: it inserts their full bytes into a compressed radix trie, whose
terminal nodes keep the winning id and the number of copies. Before the
shuffle every task merges its own copies the same way, so a text that fills a
third of the table travels once per task.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import NO_ID, id_or_lowest, stage

HELD_BYTES = 128_000_000  # text that one trie may hold before it passes new subtrees on

def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes, owner: int = NO_ID, copies: int = 0):
        self.label, self.owner, self.copies = label, owner, copies
        self.children: dict[int, Node] = {}


class Trie:
    """Compressed radix trie; a terminal has ``copies`` above 0 and the largest id as ``owner``."""

    def __init__(self):
        self.root, self.held = Node(b""), 0

    def insert(self, text: bytes, owner: int, copies: int, grow: bool = True) -> bool:
        """Count copies of a text. Without ``grow``, a text that needs a new branch is refused."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None or not text.startswith(child.label, at):
                if not grow:
                    return False
                if child is None:
                    child = Node(text[at:])
                    self.held += len(child.label)
                else:
                    # The edge splits where the texts part.
                    k = _shared(child.label, text[at:at + len(child.label)])
                    upper = Node(child.label[:k])
                    child.label = child.label[k:]
                    upper.children[child.label[0]] = child
                    child = upper
                node.children[text[at]] = child
            at += len(child.label)
            node = child
        node.copies += copies
        node.owner = max(node.owner, owner)
        return True

    @staticmethod
    def terminals(node: Node, before: bytes = b""):
        """(text, owner, copies) of every terminal at or below ``node``."""
        todo = [(node, before)]
        while todo:
            node, before = todo.pop()
            text = before + node.label
            if node.copies:
                yield text, node.owner, node.copies
            todo += [(child, text) for child in node.children.values()]


def _frames(rows, columns, most_bytes: int = 8_000_000):
    """Rows whose first value is bytes or None, as frames of bounded size."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += 50 + len(row[0] or b"")
        if size > most_bytes:
            yield pd.DataFrame(part, columns=columns)
            part, size = [], 0
    if part:
        yield pd.DataFrame(part, columns=columns)


def text_owners(docs: DataFrame, held_bytes: int = HELD_BYTES) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` and ``group_size``.

    Texts are equal when they match after lower-casing A-Z; null counts as
    empty. ``keep_id`` is the largest ``doc_id``, null only if all are null.
    A trie that holds ``held_bytes`` grows no further: subtrees it lacks go to
    the next pass, which deals their texts out anew.
    """
    def merge(frames):
        trie = Trie()
        for frame in frames:
            for text, owner in zip(frame["text"], frame["owner"].tolist()):
                trie.insert(text.encode().lower(), owner, 1)
                if trie.held > held_bytes:
                    yield from _frames(trie.terminals(trie.root), ["text", "owner", "copies"])
                    trie = Trie()
        yield from _frames(trie.terminals(trie.root), ["text", "owner", "copies"])

    def own(frames):
        columns = ["text", "owner", "copies", "text_sha256"]
        trie = Trie()
        for frame in frames:
            passed = [(bytes(text), owner, copies, None)
                      for text, owner, copies in zip(frame["text"], frame["owner"].tolist(), frame["copies"].tolist())
                      if not trie.insert(bytes(text), owner, copies, trie.held < held_bytes)]
            yield from _frames(passed, columns)
        yield from _frames(((None, owner, copies, hashlib.sha256(text).hexdigest())
                            for text, owner, copies in trie.terminals(trie.root)), columns)

    waiting = docs.select(F.coalesce("text", F.lit("")).alias("text"), id_or_lowest().alias("owner")).mapInPandas(
        merge, "text binary, owner long, copies long")
    done, deal = None, 0
    while True:
        dealt = waiting.repartition(F.length("text"), F.xxhash64(F.lit(deal), "text")).mapInPandas(
            own, "text binary, owner long, copies long, text_sha256 string")
        dealt = stage(dealt)
        owned = dealt.where("text is null").select(
            "text_sha256", F.nullif("owner", F.lit(NO_ID)).alias("keep_id"), F.col("copies").alias("group_size"))
        done = owned if done is None else done.unionByName(owned)
        waiting, deal = dealt.where("text is not null").drop("text_sha256"), deal + 1
        if waiting.isEmpty():
            return done


def exact_duplicates(docs: DataFrame, held_bytes: int = HELD_BYTES) -> DataFrame:
    """Every row's ``doc_id`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``kept`` marks the row whose id is ``keep_id``; rows that repeat both id
    and text are all marked. The hash is that of the lower-cased text in UTF-8.
    """
    def digests(frames):
        for frame in frames:
            yield frame[["owner"]].assign(text_sha256=[
                hashlib.sha256(t.encode().lower()).hexdigest() for t in frame["text"]])

    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), id_or_lowest().alias("owner")).mapInPandas(
        digests, "owner long, text_sha256 string")
    doc_id = F.nullif("owner", F.lit(NO_ID))
    return rows.join(text_owners(docs, held_bytes), "text_sha256").select(
        doc_id.alias("doc_id"), "keep_id", "group_size", doc_id.eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
