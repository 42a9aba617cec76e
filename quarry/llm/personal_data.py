"""Personal data in texts: fixed patterns, and identifiers learned from their context.

E-mail and IP addresses, card and phone numbers have patterns of their own.
They are also the seeds for everything else that looks like an identifier: the
words in front of a seed form a lexical pattern, and a pattern that mostly
stands before known personal data vouches for the unknown values behind it.
Values behind trusted patterns are reported as ``learned``. Over a few rounds,
as joins over the graph of patterns and values, they lead to further patterns.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import NO_ID, id_or_lowest, join_rows, stage

KINDS = ["email", "ip", "card", "phone", "learned"]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; saying so keeps long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Anything else with some digits may be an identifier. It can be written in groups that
# each hold a digit; only the bank code of an account number (GB00 BANK 0000) holds none.
IDENTIFIER = re.compile(r"""(?<![\w./-]) (?:[A-Z]{2}[0-9]{2}\x20[A-Z]{4}\x20)? [\w./-]*[0-9][\w./-]*
                            (?:(?<![./-]) (?:\x20?[()]\x20?|\x20) [\w./-]*[0-9][\w./-]*)* (?<![./-])""", re.X)
SHORTEST, DIGITS = 6, 3  # characters of an unknown identifier, and digits among them
DIGIT, IN_WORD = re.compile(r"[0-9]"), re.compile(r"[\w./-]")
CONTEXT = re.compile(r"[^\W\d_]+")

TRUST, SUPPORT, ROUNDS = 0.8, 3, 3


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str):
    """Leftmost matches of local part, @ and domain. Going back from each @ takes time in proportion to the text."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of addresses and numbers, by kind and start; ends are exclusive."""
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _context(text: str, start: int) -> str | None:
    """The two words before a place, lower-cased, if both stand close to it."""
    near = CONTEXT.findall(text[max(0, start - 40):start].lower())
    return " ".join(near[-2:]) if len(near) >= 2 else None


def mentions(text: str, spans: list[tuple[str, int, int]]):
    """(pattern, value, start, end, seed) of known spans and of identifiers outside of them."""
    taken = sorted({(a, b) for _, a, b in spans})
    found = [(a, b, True) for a, b in taken]
    reach = 0
    for start, end in [*taken, (len(text), len(text))]:
        # Identifiers lie between known spans; a word that runs into one is no part of them.
        stop = start
        while reach < stop < len(text) and IN_WORD.match(text, start) and IN_WORD.match(text, stop - 1):
            stop -= 1
        for m in IDENTIFIER.finditer(text, reach, max(reach, stop)):
            a, b = m.span()
            if b - a >= SHORTEST and len(DIGIT.findall(m[0])) >= DIGITS:
                found.append((a - (")" in m[0] and text[a - 1:a] == "("), b, False))
        reach = max(reach, end)
    for a, b, seed in found:
        if pattern := _context(text, a):
            value = hashlib.blake2b(text[a:b].lower().encode(), digest_size=16).digest()
            yield pattern, value, a, b, seed


def trusted_patterns(found: DataFrame, trust: float = TRUST, support: int = SUPPORT, rounds: int = ROUNDS) -> DataFrame:
    """Patterns (``pattern``, ``trust``) whose values are mostly personal data.

    ``found`` has ``pattern``, ``value`` and ``seed``. A pattern's trust is the
    mean over its distinct values: a seed counts fully, an unknown value as much
    as the best pattern before it that an earlier round trusted, others nothing.
    At least ``support`` values have to count. A trusted pattern keeps its first
    trust, so no pattern vouches for itself, not even by way of others.
    """
    edges = stage(found.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("int")).alias("seed")))
    trusted = None
    for _ in range(rounds):
        values = edges.withColumn("weight", F.col("seed").cast("double"))
        if trusted is not None:
            best = edges.where("seed = 0").join(trusted, "pattern").groupBy("value").agg(F.max("trust").alias("best"))
            values = edges.join(best, "value", "left").withColumn("weight", F.when(
                F.col("seed") == 1, 1.0).otherwise(F.coalesce("best", F.lit(0.0))))
        # Rounded, as the mean of equal weights can fall just below them.
        passed = values.groupBy("pattern").agg(F.round(F.avg("weight"), 9).alias("trust"), F.count_if(
            F.col("weight") > 0).alias("known")).where((F.col("known") >= support) & (F.col("trust") >= trust))
        passed = passed.select("pattern", "trust")
        if trusted is not None:
            passed = passed.join(trusted, "pattern", "left_anti")
        passed = stage(passed)
        trusted = passed if trusted is None else trusted.union(passed)
        if passed.isEmpty():
            break
    return trusted


def find_personal_data(docs: DataFrame, trust: float = TRUST, support: int = SUPPORT) -> DataFrame:
    """Spans of personal data in every row's whole text.

    Returns ``doc_id`` and ``spans``, an array of (``kind``, ``start``, ``end``)
    in the order of ``KINDS``, then by start; code points, end exclusive. Null
    and empty texts have none. Spans of different kinds may overlap, except
    that ``learned`` ones never touch the others.
    """
    def scan(frames):
        for frame in frames:
            spans = [known_spans(t) for t in frame["text"]]
            yield frame[["owner", "text_key"]].assign(spans=[
                [{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans], found=[
                [dict(zip(("pattern", "value", "start", "end", "seed"), m)) for m in mentions(t, s)]
                for t, s in zip(frame["text"], spans)])

    scanned = stage(docs.select(id_or_lowest().alias("owner"), F.xxhash64("text").alias("text_key"),
                                F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        scan, "owner long, text_key long, spans array<struct<kind string, start int, end int>>, "
              "found array<struct<pattern string, value binary, start int, end int, seed boolean>>"))
    scanned = scanned.withColumn("doc_id", F.nullif("owner", F.lit(NO_ID)))
    found = scanned.select("doc_id", "text_key", F.explode("found").alias("f")).select("doc_id", "text_key", "f.*")
    learned = (found.where("not seed").join(trusted_patterns(found, trust, support), "pattern")
               .groupBy("doc_id", "text_key")
               .agg(F.array_sort(F.collect_set(F.struct(F.lit("learned").alias("kind"), "start", "end"))).alias("more")))
    return join_rows(scanned.select("doc_id", "text_key", "spans"), learned, "left").select(
        "doc_id", F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more")).alias("spans"))
