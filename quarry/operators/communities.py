"""Communities of high modularity in a graph of any size.

Modularity is Q = sum over communities of L/m - (D/2m)^2, with L the edges inside, D the
sum of the degrees and m all edges. The search alternates two steps until neither finds anything:

- *Moves.* Every vertex looks for the neighbouring community in which it raises Q most. In each
  round the communities are ranked anew by a hash, and vertices move down this order only, so that two
  never just trade places. A round that lowers Q all the same, since too many moved at
  once, is taken back, and fewer move in the next.
- *Merges.* Communities are first cut into their connected parts. Then each becomes one vertex of a
  smaller, weighted graph, in which a move is a merge. The graph is contracted again after every
  round, until no merge raises Q.

A round is one or two Spark jobs of joins and aggregates over the edges; the driver
sees sums only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import canonical_edges, connected_components, label_propagation, symmetrize
from quarry.session import Scratch, cut_lineage

NO_GAIN = 1e-9  # changes of Q up to this do not count
ROUNDING = 1e-12
MOVABLE = 0.01  # share of the vertices that may be left with a better place
EARLY = 20  # the first merges begin when this many times as many could still move


@dataclass
class Graph:
    """A weighted graph: ``links`` (v, u, w) in both directions, ``m`` its weight with ``loops`` within vertices."""

    links: DataFrame
    m: float
    loops: float = 0.0


class Search:
    """Searches for places (v, c, k), the community and degree of every vertex, that raise Q."""

    def __init__(self, scratch: Scratch, most_movable: int):
        self.scratch, self.most_movable = scratch, most_movable

    def look(self, graph: Graph, places: DataFrame, turn: int) -> tuple[DataFrame, float, int]:
        """Table, Q, and how many vertices could raise it.

        The table has (v, c, k, target, gain), with a null target for vertices that stay in this turn.
        """
        m = graph.m
        placed = places.join(places.groupBy("c").agg(F.sum("k").alias("d")), "c")
        around = (graph.links.join(placed.select(F.col("v").alias("u"), "c", "d"), "u")
                  .groupBy("v", "c").agg(F.sum("w").alias("w"), F.max("d").alias("d")))
        own = placed.select("v", F.col("c").alias("own"), "k", F.col("d").alias("own_d"))
        is_own = F.col("c") == F.col("own")
        choice = F.struct((F.col("w") / m - F.col("k") * F.col("d") / (2 * m * m)).alias("score"), "c")
        looked = own.join(around, "v", "left").groupBy("v", "own", "k", "own_d").agg(
            F.coalesce(F.sum(F.when(is_own, F.col("w"))), F.lit(0.0)).alias("inner"),
            F.max(F.when(~is_own, choice)).alias("best"))
        stay = F.col("inner") / m - F.col("k") * (F.col("own_d") - F.col("k")) / (2 * m * m)
        rank = lambda c: F.xxhash64(F.lit(turn), c)
        gain = F.col("best.score") - stay
        could = F.coalesce(gain > NO_GAIN, F.lit(False))
        table, seen = self.scratch.measure(
            looked.select("v", F.col("own").alias("c"), "k", "inner", "own_d", could.alias("could"), gain.alias("gain"),
                          F.when(could & (rank("best.c") < rank("own")), F.col("best.c")).alias("target")),
            F.sum("inner").alias("inner"), F.sum(F.col("k") * F.col("own_d")).alias("squares"),
            F.count_if("could").alias("movable"))
        q = (graph.loops + (seen["inner"] or 0) / 2) / m - (seen["squares"] or 0) / (4 * m * m)
        return table.select("v", "c", "k", "target", "gain"), q, seen["movable"]

    def go(self, table: DataFrame, turn: int, share: float) -> DataFrame:
        """The places after ``share`` of the vertices went to their targets."""
        goes = F.pmod(F.xxhash64(F.lit(-1 - turn), "v"), F.lit(1_000_000)) < int(1_000_000 * share)
        return table.select("v", F.when(goes, F.coalesce("target", "c")).otherwise(F.col("c")).alias("c"), "k")

    def move(self, graph: Graph, places: DataFrame, most_movable: int) -> tuple[DataFrame, float, bool]:
        """Move vertices until at most ``most_movable`` could still raise Q: (places, Q, whether any moved)."""
        best, best_q, share, turn, moved = places, None, 1.0, 0, False
        while True:
            table, q, movable = self.look(graph, places, turn)
            if best_q is not None and q < best_q - ROUNDING:
                places, share = best, share / 2
            else:
                moved |= best_q is not None and q > best_q + ROUNDING
                best, best_q = places, q
                if movable <= most_movable:
                    return best, best_q, moved
                places, share = self.go(table, turn, max(share, 1 / movable)), min(1.0, 1.5 * share)
            turn += 1

    def contract(self, graph: Graph, places: DataFrame) -> tuple[Graph, DataFrame]:
        """The graph of the communities, and each as a vertex in a community of its own."""
        v, u = (places.select(F.col("v").alias(end), F.col("c").alias(f"c{end}")) for end in "vu")
        links, seen = self.scratch.measure(
            graph.links.join(v, "v").join(u, "u").where("cv != cu")
            .groupBy(F.col("cv").alias("v"), F.col("cu").alias("u")).agg(F.sum("w").alias("w")), F.sum("w").alias("w"))
        units = places.groupBy("c").agg(F.sum("k").alias("k")).select(F.col("c").alias("v"), "c", "k")
        return Graph(links, graph.m, graph.m - (seen["w"] or 0) / 2), self.scratch.store(units)

    def merge(self, graph: Graph, places: DataFrame) -> DataFrame:
        """Join communities until no two together raise Q."""
        small, units = self.contract(graph, places)
        state = small, units, units.select(F.col("v").alias("x"), "c")
        best, best_q, one_each, turn = state, None, False, 0
        while True:
            small, units, joined = state
            table, q, movable = self.look(small, units, turn)
            if best_q is not None and q < best_q - ROUNDING:
                state, one_each = best, True
            else:
                best, best_q = state, q
                if not movable:
                    return self.scratch.store(places.withColumnRenamed("c", "x").join(joined, "x").select("v", "c", "k"))
                # Only units that stay are joined, so all of a new community is linked to one of them.
                staying = table.where("target is null").select(F.col("v").alias("target"))
                joins = table.join(staying, "target", "left_semi").select("v", "target", "gain")
                if one_each:
                    # Merges that share no community add up, so Q cannot fall again.
                    joins = joins.groupBy("target").agg(F.max_by("v", F.struct("gain", "v")).alias("v"))
                moved = self.scratch.store(units.join(joins.select("v", "target"), "v", "left").select(
                    "v", F.coalesce("target", "c").alias("c"), "k"))
                to = moved.select(F.col("v").alias("c"), F.col("c").alias("to"))
                state = *self.contract(small, moved), self.scratch.store(
                    joined.join(to, "c").select("x", F.col("to").alias("c")))
            turn += 1

    def connected(self, graph: Graph, places: DataFrame) -> DataFrame:
        """Every community cut into its connected parts."""
        v, u = (places.select(F.col("v").alias(end), F.col("c").alias(f"c{end}")) for end in "vu")
        inner = graph.links.where("v < u").join(v, "v").join(u, "u").where("cv = cu")
        parts = connected_components(inner.select(F.col("v").alias("src"), F.col("u").alias("dst")),
                                     places.select(F.col("v").alias("vertex")))
        return self.scratch.store(places.select("v", "k").join(
            parts.select(F.col("vertex").alias("v"), F.col("component").alias("c")), "v").select("v", "c", "k"))

    def improve(self, graph: Graph, places: DataFrame) -> tuple[DataFrame, float]:
        """Move and merge until neither pays. Merges come early, as they place most vertices at once."""
        places, _, _ = self.move(graph, places, EARLY * self.most_movable)
        while True:
            places = self.merge(graph, self.connected(graph, places))
            places, q, moved = self.move(graph, places, self.most_movable)
            if not moved:
                return places, q


def modularity_communities(edges: DataFrame) -> DataFrame:
    """(vertex, community, q): a partition of high modularity q, each community named after its smallest vertex.

    Self-links, repeats and directions of ``edges`` (src, dst) do not count. Every community is connected, no
    merge of two raises q, and at most ``MOVABLE`` of the vertices could raise it by moving alone. q is at
    least that of the connected components and of label propagation. No edges give no rows.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges, seen = scratch.measure(canonical_edges(edges), F.count("*").alias("m"))
        graph = Graph(symmetrize(edges).select(F.col("src").alias("v"), F.col("dst").alias("u"), F.lit(1.0).alias("w")),
                      float(max(seen["m"], 1)))
        degrees, seen = scratch.measure(graph.links.groupBy("v").agg(F.sum("w").alias("k")), F.count("*").alias("n"))
        search = Search(scratch, max(1, int(MOVABLE * seen["n"])))
        places, q = search.improve(graph, degrees.select("v", F.col("v").alias("c"), "k"))
        for other in (connected_components(edges).withColumnRenamed("component", "community"), label_propagation(edges)):
            start = scratch.store(other.select(F.col("vertex").alias("v"), F.col("community").alias("c"))
                                  .join(degrees, "v").select("v", "c", "k"))
            if search.look(graph, start, 0)[1] > q:
                places, q = search.improve(graph, start)
        names = scratch.store(places.groupBy("c").agg(F.min("v").alias("community")))
        return cut_lineage(places.join(names, "c").select(F.col("v").alias("vertex"), "community", F.lit(q).alias("q")))
