"""Token ids of whole texts, exactly as the ``tokenizers`` library gives them."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

REMEMBERED = 1_000_000
BATCH_CHARS = 8_000_000
JOINED, AT_ONCE = 50, 20_000  # parts that are encoded as one text, and in one call


def _visible(data: np.ndarray) -> np.ndarray:
    """Which bytes end a visible character, of ASCII or of two-byte characters from U+00C0 on."""
    visible = (data > 32) & (data < 127)
    visible[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return visible


# ASCII letters and punctuation, by byte.
LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
MARK = np.array([32 < i < 127 and not chr(i).isalnum() for i in range(256)])


def _part_starts(text: bytes, text_starts: np.ndarray, whole: Sequence[bytes] = ()) -> np.ndarray:
    """Where texts can be cut without a change to their tokens, as places in their UTF-8 bytes.

    Byte-level BPE splits a text before every blank or line feed that follows
    a visible character, and before punctuation that follows a letter, so the parts can be encoded one by one.
    Only ASCII and two-byte characters from U+00C0 on are looked at, and as letters those up to U+024F; other
    texts have longer parts. The strings in ``whole`` are never cut.
    """
    data = np.frombuffer(text, np.uint8)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((data[1:] == 32) | (data[1:] == 10)) & _visible(data)[:-1]
    marks = np.flatnonzero(MARK[data[2:]]) + 2
    last, lead = data[marks - 1], data[marks - 2]
    # U+00D7 and U+00F7 are signs, not letters.
    accented = (last >= 0x80) & (lead >= 0xC3) & (lead <= 0xC9) & ~((lead == 0xC3) & ((last == 0x97) | (last == 0xB7)))
    cut[marks[LETTER[last] | accented]] = True
    for string in whole:
        at = text.find(string)
        while at >= 0:
            cut[at + 1:at + len(string)] = False
            at = text.find(string, at + 1)
    cut[text_starts] = True
    return np.flatnonzero(cut[:-1])


def _gather(ids: np.ndarray, ends: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some parts, one after the other, and where each begins and ends; part ``i`` has ``ends[i]`` to ``ends[i + 1]``."""
    begin = ends.take(part)
    lengths = ends.take(part + 1)
    lengths -= begin
    new_ends = np.concatenate([[0], np.cumsum(lengths)])
    begin -= new_ends[:-1]
    at = np.repeat(begin, lengths)
    at += np.arange(new_ends[-1])
    return ids.take(at), new_ends


class Encoder:
    """Encodes texts with one tokenizer file and remembers the parts it has seen.

    Words repeat, so most parts are looked up instead of encoded. About
    ``REMEMBERED`` parts are kept. Tokenizers of another kind than plain
    byte-level BPE get whole texts.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        before = spec.get("pre_tokenizer") or {}
        self.in_parts = (
            before.get("type") == "ByteLevel" and before.get("use_regex", True)
            and not before.get("add_prefix_space") and not spec.get("normalizer")
            and not spec.get("truncation") and not spec.get("padding")
            and not any(" " in t["content"] or "\n" in t["content"] or t["lstrip"] or t["rstrip"]
                        or t["single_word"] for t in spec.get("added_tokens", [])))
        self.whole = [t["content"].encode() for t in spec.get("added_tokens", []) if t["content"]]
        # Byte-level tokens have one character for each byte.
        added = {t["id"]: len(t["content"].encode()) for t in spec.get("added_tokens", [])}
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab().items()} | added
        self.token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self.token_bytes[list(sizes)] = list(sizes.values())
        self._forget()

    def _forget(self):
        self.parts = pa.array([], pa.large_string())
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ends = np.cumsum([0, *map(len, found)])
        return np.fromiter(chain.from_iterable(e.ids for e in found), "<u4", ends[-1]), ends

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode``, for parts of texts; many are encoded as one text, since each call has its price.

        A part that begins with a blank or line feed may follow any that ends visibly. The
        lengths of the tokens tell where the parts' ids end.
        """
        data = np.frombuffer(parts.buffers()[2] or b"", np.uint8)
        edges = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset:parts.offset + len(parts) + 1]
        first, last = data[edges[:-1]], _visible(data)[edges[1:] - 1]
        follows = ((first == 32) | (first == 10)) & last
        order = np.argsort(~follows, kind="stable")
        texts, joined = parts.take(pa.array(order)), int(follows.sum())
        ids, counts = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for start in range(0, len(parts), AT_ONCE):
            some = texts[start:start + AT_ONCE].to_pylist()
            own = max(joined - start, 0)  # the first ones are joined
            found, ends = self._encode(["".join(some[i:min(i + JOINED, own)]) for i in range(0, min(own, len(some)), JOINED)])
            reach = np.cumsum(self.token_bytes[found])
            wanted = np.cumsum((edges[1:] - edges[:-1])[order[start:start + min(own, len(some))]])
            ids.append(found)
            counts.append(np.diff(np.searchsorted(reach, wanted, side="right"), prepend=0))
            found, ends = self._encode(some[own:])
            ids.append(found)
            counts.append(np.diff(ends))
        counts = np.concatenate(counts)
        ends = np.cumsum(np.append(0, counts))
        # Back to the order in which the parts came.
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return _gather(np.concatenate(ids), ends, place)

    def _learn(self, parts: pa.Array) -> np.ndarray:
        """Places of distinct parts among the remembered ones; encodes those that are new."""
        if len(self.parts) > REMEMBERED:
            self._forget()
        at = pc.index_in(parts, self.parts)
        new = parts.filter(at.is_null())
        ids, ends = self._encode_parts(new)
        places = at.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = len(self.parts) + np.arange(len(new))
        self.parts = pa.concat_arrays([self.parts, new])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends[1:]])
        self.ids = np.concatenate([self.ids, ids])
        return places

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin and end: ``ends[i]`` to ``ends[i + 1]``."""
        if not self.in_parts:
            return self._encode(texts)
        encoded = [t.encode() for t in texts]
        data = b"".join(encoded)
        text_ends = np.cumsum([0, *map(len, encoded)])
        starts = _part_starts(data, text_ends, self.whole)
        parts = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)).dictionary_encode()
        part = self._learn(parts.dictionary)[parts.indices.to_numpy()]
        ids, ends = _gather(self.ids, self.ends, part)
        return ids, ends[np.searchsorted(starts, text_ends)]


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer definition; a worker process keeps it between tasks."""
    if TaskContext.get():  # other tasks have the other cores
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def batches(texts: pd.Series, most_chars: int = BATCH_CHARS):
    """Cut a column into runs of at most about ``most_chars`` characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
