"""Set similarity: exact Jaccard joins and banded MinHash search.

A membership table has one row per (set_id, member); repeats do not matter.
Every operator works on such rows, so a very large set is spread over many
tasks instead of being one array in one task.

Both searches number the sets and work in blocks of them (see
:mod:`quarry.operators.meetings`): a block gets the members of its sets with all other
sets that hold them, and counts what each of its sets shares with any other. Pairs that are not
similar never become rows.

Exact search (:func:`exact_similar_pairs`) looks at all sets that share a member.

MinHash search (:func:`similar_pairs`) hashes each member with ``n_hashes``
seeded linear functions ``(a * x + b) mod p`` over a 64-bit member hash,
keeps the minimum of each per set, cuts the signature into bands and pairs
sets that agree on a whole band.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.ordering import dense_rank_index
from quarry.operators.meetings import Meetings, block_count, by_block
from quarry.session import stage

# Mersenne prime 2^31 - 1: modulus of the linear hash functions.
PRIME = 2147483647
N_HASHES = 210
ROWS_PER_BAND = 3
THRESHOLD = 0.5
HASH_SEED = 553
# Larger buckets are joined in parts of about this many sets.
BUCKET_PART = 500
# So many of the commonest members are compared as bits when MinHash candidates are verified.
COMMON_MEMBERS = 5


def memberships(df: DataFrame, set_col: str, member_col: str) -> DataFrame:
    """Distinct (set_id, member) rows of two columns of ``df``."""
    return (df.select(F.col(set_col).alias("set_id"), F.col(member_col).alias("member"))
            .where(F.col("set_id").isNotNull() & F.col("member").isNotNull())
            .distinct())


def member_sets(members: DataFrame) -> DataFrame:
    """(set_id, members sorted, size): the collected sets, for reports."""
    return (members.groupBy("set_id")
            .agg(F.array_sort(F.collect_set("member")).alias("members"))
            .select("set_id", "members", F.size("members").cast("long").alias("size")))


def set_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("set_id").agg(F.count(F.lit(1)).alias("size"))


def hash_coefficients(n: int = N_HASHES, seed: int = HASH_SEED) -> list[tuple[int, int]]:
    """``n`` seeded (a, b) pairs with 1 <= a < p and 0 <= b < p."""
    rng = np.random.default_rng(seed)
    a = rng.integers(1, PRIME, size=n, dtype=np.int64)
    b = rng.integers(0, PRIME, size=n, dtype=np.int64)
    return [(int(x), int(y)) for x, y in zip(a, b)]


def member_hash(member: Column) -> Column:
    """Member id to an integer in [0, p), the input of the linear hashes."""
    return F.pmod(F.xxhash64(member), F.lit(PRIME))


def minhash_signatures(members: DataFrame, n_hashes: int = N_HASHES,
                       seed: int = HASH_SEED) -> DataFrame:
    """(set_id, signature array<long>): the minimum of every hash over a set.

    One aggregate per hash function. The members are brought together first: they are
    far smaller than the minima of every task. a*x stays below 2^62.
    """
    x = member_hash(F.col("member"))
    hashed = members.select("set_id", x.alias("x")).repartition("set_id")
    mins = [F.min(F.pmod(F.lit(a) * F.col("x") + F.lit(b), F.lit(PRIME))).alias(f"h{i}")
            for i, (a, b) in enumerate(hash_coefficients(n_hashes, seed))]
    return (hashed.groupBy("set_id").agg(*mins)
            .select("set_id", F.array(*[f"h{i}" for i in range(n_hashes)]).alias("signature")))


def lsh_bands(signatures: DataFrame, rows: int = ROWS_PER_BAND) -> DataFrame:
    """(set_id, band, band_key): consecutive slices of ``rows`` signature values."""
    n_bands = F.size("signature") / F.lit(rows)
    starts = F.sequence(F.lit(0), (n_bands - 1).cast("int"))
    slices = F.transform(starts, lambda i: F.slice("signature", i * rows + 1, rows))
    return signatures.select("set_id", F.posexplode(slices).alias("band", "band_key"))


def _bucket_sizes(bands: DataFrame) -> DataFrame:
    return bands.groupBy("band", "band_key").agg(F.count(F.lit(1)).alias("bucket_size"))


def lsh_candidates(bands: DataFrame) -> DataFrame:
    """Distinct (id_1 < id_2) of all sets that agree on a band.

    A bucket above ``BUCKET_PART`` sets is joined in parts, each of which
    meets the whole bucket in a task of its own.
    """
    sized = bands.join(_bucket_sizes(bands), ["band", "band_key"]).withColumn(
        "parts", F.ceil(F.col("bucket_size") / BUCKET_PART))
    left = sized.withColumn("part", F.expr("pmod(xxhash64(set_id), parts)")).alias("l")
    right = sized.withColumn("part", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("r")
    return (left.join(right, ["band", "band_key", "part"])
            .where(F.col("l.set_id") < F.col("r.set_id"))
            .select(F.col("l.set_id").alias("id_1"), F.col("r.set_id").alias("id_2"))
            .distinct())


def intersection_sizes(pairs: DataFrame, members: DataFrame, sizes: DataFrame) -> DataFrame:
    """(id_1, id_2, size_1, size_2, n_common) for given pairs.

    Each pair walks the members of its smaller set and looks each one up in
    the other set with an equi-join on (set_id, member).
    """
    s1 = sizes.select(F.col("set_id").alias("id_1"), F.col("size").alias("size_1"))
    s2 = sizes.select(F.col("set_id").alias("id_2"), F.col("size").alias("size_2"))
    sized = pairs.select("id_1", "id_2").join(s1, "id_1").join(s2, "id_2")
    first_small = F.col("size_1") <= F.col("size_2")
    oriented = sized.select(
        "id_1", "id_2", "size_1", "size_2",
        F.when(first_small, F.col("id_1")).otherwise(F.col("id_2")).alias("walk"),
        F.when(first_small, F.col("id_2")).otherwise(F.col("id_1")).alias("probe"))
    # Left join: a pair whose smaller set is empty keeps its row with 0 shared.
    walked = oriented.join(members.select(F.col("set_id").alias("walk"), "member"), "walk", "left")
    probe = members.select(F.col("set_id").alias("probe"), "member", F.lit(1).alias("hit"))
    hits = (walked.join(probe, ["probe", "member"], "left")
            .groupBy("id_1", "id_2", "size_1", "size_2")
            .agg(F.count("hit").alias("n_common")))
    return hits


def jaccard(pairs: DataFrame, members: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """(id_1, id_2, n_common, n_union, similarity) for given pairs."""
    if sizes is None:
        sizes = set_sizes(members)
    inter = intersection_sizes(pairs, members, sizes)
    union = F.col("size_1") + F.col("size_2") - F.col("n_common")
    return inter.select("id_1", "id_2", "n_common", union.alias("n_union"),
                        F.try_divide(F.col("n_common"), union).alias("similarity"))


@dataclass
class _Kinds:
    """Kinds of sets, by size and by which of the commonest members they hold; tasks get a copy."""

    first: np.ndarray      # first number of each kind; sets are numbered kind by kind
    size: np.ndarray       # members of a set of that kind
    common: np.ndarray     # which of the commonest members it holds, one bit each

    def shared(self, one: int, two: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Members in common and in total, given how many others than the commonest are shared."""
        a, b = (np.searchsorted(self.first, x, "right") - 1 for x in (one, two))
        n_common = counted + np.bitwise_count(self.common[a] & self.common[b])
        return n_common, self.size[a] + self.size[b] - n_common

    def ends(self, last: np.ndarray, threshold: float, n_sets: int) -> np.ndarray:
        """For each number, the first one whose set is too large to be similar."""
        largest = self.size[np.searchsorted(self.first, last, "right") - 1] / threshold + 1e-6
        return np.append(self.first, n_sets)[np.searchsorted(self.size, largest, "right")].astype(np.int32)


def _numbered(members: DataFrame, n_common: int) -> tuple[DataFrame, DataFrame, _Kinds, int]:
    """Dense numbers of the sets: (set_id, id), (member, id), kinds of sets, number of blocks.

    The ``n_common`` commonest members are bits of a set's kind and have no rows, so that nobody has to meet under them.
    """
    counts = members.groupBy("member").agg(F.count("*").alias("n"))
    top = [r["member"] for r in counts.orderBy(F.desc("n"), "member").limit(n_common).collect()] if n_common else []
    bits = F.lit(0).cast("long")
    for i, member in enumerate(top):
        bits = F.when(F.col("member") == member, 1 << i).otherwise(bits)
    sets = members.groupBy("set_id").agg(F.count("*").alias("size"), F.bit_or(bits).alias("common"))
    numbered = stage(dense_rank_index(sets, ["size", "common", "set_id"], "id").withColumn("id", F.col("id").cast("int")))
    kinds = numbered.groupBy("size", "common").agg(F.min("id").alias("first")).orderBy("first").collect()
    first, size, common = (np.array([r[x] for r in kinds], dtype=np.int64) for x in ("first", "size", "common"))
    ids = numbered.select("set_id", "id")
    rows = members.where(~F.col("member").isin(top)) if top else members
    return (ids, rows.join(ids, "set_id").select("member", "id"), _Kinds(first, size, common),
            block_count(members.count(), 32))


def _named(found: DataFrame, ids: DataFrame) -> DataFrame:
    """(id_1 < id_2, n_common, n_union, similarity) of pairs of numbers."""
    one, two = (ids.withColumnsRenamed({"id": x, "set_id": f"set_{x}"}) for x in ("one", "two"))
    return found.join(one, "one").join(two, "two").select(
        F.least("set_one", "set_two").alias("id_1"), F.greatest("set_one", "set_two").alias("id_2"),
        "n_common", "n_union", (F.col("n_common") / F.col("n_union")).alias("similarity"))


PAIR_COLUMNS = ["one", "two", "n_common", "n_union"]


def _pair_table(parts: list[tuple]) -> pa.Table:
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 4
    return pa.table([pa.array(x, pa.int64()) for x in columns], PAIR_COLUMNS)


def exact_similar_pairs(members: DataFrame, threshold: float = THRESHOLD, shared: int = 1,
                        stored: bool = False) -> DataFrame:
    """Every (id_1 < id_2, n_common, n_union, similarity) with Jaccard >= threshold.

    ``shared`` says that all sets are large enough for similar ones to share so many
    members. Then one less of the commonest members can be left out of the search, and are
    counted where other members bring two sets together. ``stored`` members are not written again.
    """
    members = members.select("set_id", "member")
    ids, held, kinds, blocks = _numbered(members if stored else stage(members), shared - 1)
    # Sets are numbered by size, so a block of neighbours needs only sets of about their size.
    n_sets = ids.count()
    width = max(1, -(-n_sets // blocks))
    ends = kinds.ends(np.arange(1, blocks + 1) * width - 1, threshold, n_sets) if n_sets else np.zeros(blocks, np.int32)

    def compare(key, rows):
        met, found = Meetings(rows, key[0].as_py(), blocks, width), []
        for one in met.members():
            two, counted, _ = met.of(one)
            counted, two = counted[two > one], two[two > one]
            n_common, n_union = kinds.shared(one, two, counted)
            near = n_common / n_union >= threshold
            if near.any():
                found.append((np.repeat(one, near.sum()), two[near], n_common[near], n_union[near]))
        return _pair_table(found)

    found = by_block(held, ["member"], blocks, (), width, ends).groupBy("block").applyInArrow(
        compare, "one long, two long, n_common long, n_union long")
    return _named(stage(found), ids)


@dataclass
class Search:
    """Result of a MinHash search: verified pairs and the numbers of candidates."""

    found: DataFrame      # id_1, id_2, similarity
    tallies: DataFrame    # n_candidates, n_pairs, n_collisions, to be summed

    def counts(self) -> dict:
        """Numbers of candidates, results and hash collisions.

        A collision is a candidate pair whose sets share no member: only
        equal hash values, not shared members, put it in a bucket.
        """
        names = ["n_candidates", "n_pairs", "n_collisions"]
        return self.tallies.agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in names]).first().asDict()


def similar_pairs(members: DataFrame, threshold: float = THRESHOLD, n_hashes: int = N_HASHES,
                  rows: int = ROWS_PER_BAND, seed: int = HASH_SEED, stored: bool = False) -> Search:
    """Banded MinHash search, verified exactly.

    ``found`` holds the pairs (id_1 < id_2, similarity) that agree on a band
    and reach ``threshold``; ``counts()`` reports candidates and results. Buckets and members are
    dealt out by the same blocks of sets, so each block verifies its candidates itself. ``stored`` members are
    not written again.
    """
    members = members.select("set_id", "member")
    members = members if stored else stage(members)
    ids, held, kinds, blocks = _numbered(members, COMMON_MEMBERS)
    bands = lsh_bands(minhash_signatures(members.join(ids, "set_id").select(
        F.col("id").alias("set_id"), "member"), n_hashes, seed), rows)
    # Bands whose keys hash alike only add candidates.
    buckets = bands.select(F.xxhash64("band", "band_key").alias("bucket"), F.col("set_id").alias("id"))

    def verify(key, buckets, rows):
        near, met = (Meetings(x, key[0].as_py(), blocks) for x in (buckets, rows))
        found, tally = [], np.zeros(3, np.int64)
        for one in near.members():
            two = near.of(one)[0]
            two = two[two > one]
            if not len(two):
                continue
            others, n, _ = met.of(one)
            counted = np.zeros(len(two), np.int64)
            if len(others):
                spot = np.minimum(np.searchsorted(others, two), len(others) - 1)
                counted = np.where(others[spot] == two, n[spot], 0)
            n_common, n_union = kinds.shared(one, two, counted)
            good = n_common / n_union >= threshold
            tally += len(two), good.sum(), (n_common == 0).sum()
            if good.any():
                found.append((np.repeat(one, good.sum()), two[good], n_common[good], n_union[good]))
        # The block's numbers of candidates, pairs and collisions stand in a row without a first set.
        return pa.concat_tables([_pair_table(found), pa.table([pa.array([x], pa.int64()) for x in (None, *tally.tolist())], PAIR_COLUMNS)])

    scored = stage(by_block(buckets, ["bucket"], blocks).groupBy("block")
                         .cogroup(by_block(held, ["member"], blocks).groupBy("block"))
                         .applyInArrow(verify, "one long, two long, n_common long, n_union long"))
    tallies = scored.where("one is null").select(
        F.col("two").alias("n_candidates"), F.col("n_common").alias("n_pairs"), F.col("n_union").alias("n_collisions"))
    return Search(_named(scored.where("one is not null"), ids).select("id_1", "id_2", "similarity"), tallies)


def estimate_jaccard(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """(id_1, id_2, estimate): share of equal positions of the two signatures."""
    s1 = signatures.select(F.col("set_id").alias("id_1"), F.col("signature").alias("sig_1"))
    s2 = signatures.select(F.col("set_id").alias("id_2"), F.col("signature").alias("sig_2"))
    equal = F.aggregate(F.zip_with("sig_1", "sig_2", lambda x, y: F.when(x == y, 1).otherwise(0)),
                        F.lit(0), lambda acc, v: acc + v)
    return (pairs.join(s1, "id_1").join(s2, "id_2")
            .select("id_1", "id_2", (equal / F.size("sig_1")).alias("estimate")))
