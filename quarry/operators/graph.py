"""Graph operators over an undirected simple edge list (src < dst).

Every algorithm is a loop of joins and aggregations over edge and vertex
frames; the driver holds only loop counters. Each round is checkpointed so
the plan does not grow with the number of rounds; betweenness caches the
edges of a batch of roots and checkpoints only its vertices and sums.

- Breadth-first search from many roots at once: a frontier of
  (root, vertex, n_paths) rows is joined to the directed edges and
  anti-joined against the last two levels (enough in an undirected graph).
- Edge credits and betweenness follow Brandes: the forward search keeps its
  shortest-path edges with the parent's path count, and credits flow from
  the deepest level back to the root with one join per level. All-roots
  betweenness works on dense long ids (assigned in id order) and runs the
  roots in batches sized so the (root, vertex) state stays under a budget.
- Connected components contract the graph: every vertex joins the neighbour
  that ranks first in a random order, new in each round, so even a long path is gone after
  O(log n) rounds, and every round has fewer edges than the one before.
- Label propagation is synchronous: each round counts neighbour labels with
  one aggregate and keeps the most common, ties to the smallest label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ordering import dense_rank_index
from quarry.session import Scratch, cut_lineage

# Betweenness scores are compared after rounding to this many places.
SCORE_PLACES = 9
# All-roots betweenness runs as many roots per batch as keep its rows under this number: a search
# holds one for each vertex and, at most, one for each edge that it reaches.
STATE_ROW_BUDGET = 100_000_000


def canonical_edges(edges: DataFrame) -> DataFrame:
    """(src < dst) rows, one per unordered pair; self-loops dropped."""
    return (edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
            .where(F.col("src") != F.col("dst"))
            .distinct())


def symmetrize(edges: DataFrame) -> DataFrame:
    """Both directions of every edge of a canonical edge list."""
    return edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def vertices(edges: DataFrame) -> DataFrame:
    """(vertex, degree) for every endpoint of a canonical edge list."""
    return (symmetrize(edges).groupBy(F.col("src").alias("vertex"))
            .agg(F.count(F.lit(1)).alias("degree")))


def adjacency(edges: DataFrame) -> DataFrame:
    """(vertex, neighbours sorted, degree)."""
    return (symmetrize(edges).groupBy(F.col("src").alias("vertex"))
            .agg(F.array_sort(F.collect_list("dst")).alias("neighbours"))
            .select("vertex", "neighbours", F.size("neighbours").cast("long").alias("degree")))


def top_degree_roots(edges: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` vertices of highest degree, ties to the smaller id: (root)."""
    return (vertices(edges).orderBy(F.desc("degree"), "vertex").limit(k)
            .select(F.col("vertex").alias("root")))


def _directed(edges: DataFrame) -> DataFrame:
    return symmetrize(edges).select(F.col("src").alias("vertex"), F.col("dst").alias("next"))


def bfs_levels(edges: DataFrame, roots: DataFrame, with_parents: bool = False,
               with_dag: bool = False, keep=cut_lineage):
    """Levels of a multi-source breadth-first search.

    Returns frames L_0, L_1, ... with (root, vertex, depth, n_paths[, parents]):
    the vertices first reached at that depth and their number of shortest
    paths (a double; it can exceed a long). With ``with_dag`` also returns,
    per level d >= 1, the shortest-path edges into it, stored by ``keep``:
    (root, parent, vertex, sigma_parent).
    """
    directed = cut_lineage(_directed(edges))
    level = cut_lineage(roots.select(
        "root", F.col("root").alias("vertex"), F.lit(0).alias("depth"),
        F.lit(1.0).alias("n_paths"),
        *([F.array().cast("array<string>").alias("parents")] if with_parents else [])))
    levels = [level]
    dags = [None]
    prev = None
    depth = 0
    while True:
        step = (level.select("root", F.col("vertex").alias("parent"), "n_paths")
                .join(directed.withColumnRenamed("vertex", "parent"), "parent")
                .select("root", F.col("next").alias("vertex"), "parent", "n_paths"))
        seen = level.select("root", "vertex")
        if prev is not None:
            seen = seen.unionByName(prev.select("root", "vertex"))
        step = step.join(seen, ["root", "vertex"], "left_anti")
        if with_dag:
            step = keep(step)
        aggs = [F.sum("n_paths").alias("n_paths")]
        if with_parents:
            aggs.append(F.array_sort(F.collect_list("parent")).alias("parents"))
        nxt = cut_lineage(step.groupBy("root", "vertex").agg(*aggs)
                          .withColumn("depth", F.lit(depth + 1)))
        if nxt.isEmpty():
            break
        nxt = nxt.select(*level.columns)
        levels.append(nxt)
        dags.append(step.select("root", "parent", "vertex",
                                F.col("n_paths").alias("sigma_parent")) if with_dag else None)
        prev, level = level, nxt
        depth += 1
    return (levels, dags) if with_dag else levels


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reachable(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """(root, vertex) for every vertex reachable from a root, itself included."""
    return _union_all([lv.select("root", "vertex") for lv in bfs_levels(edges, roots)])


def shortest_paths(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """(root, vertex, depth, n_paths, parents) of a multi-source BFS."""
    levels = bfs_levels(edges, roots, with_parents=True)
    return _union_all(levels).select("root", "vertex", F.col("depth").cast("int"),
                                     "n_paths", "parents")


def edge_credits(edges: DataFrame, roots: DataFrame, keep=cut_lineage) -> DataFrame:
    """(root, src, dst, credit): Brandes credit of each edge from each root.

    Going from the deepest level up, a vertex w passes
    ``n_paths(v) / n_paths(w) * (1 + credit received by w)`` to every parent v.
    The shortest-path edges saved by the forward search carry n_paths(v), so
    each level needs one join with its own vertices and one aggregate.
    ``keep`` stores rows that later levels read; every eighth level is
    checkpointed in any case, so plans stay short on deep graphs.
    """
    levels, dags = bfs_levels(edges, roots, with_dag=True, keep=keep)
    credits = []
    received = None  # (root, vertex, delta) for the current level
    for d in range(len(levels) - 1, 0, -1):
        child = levels[d].select("root", "vertex", F.col("n_paths").alias("sigma_child"))
        if received is not None:
            child = (child.join(received, ["root", "vertex"], "left")
                     .withColumn("delta", F.coalesce("delta", F.lit(0.0))))
        else:
            child = child.withColumn("delta", F.lit(0.0))
        flows = (dags[d].join(child, ["root", "vertex"])
                 .select("root", "parent", F.col("vertex").alias("child"),
                         (F.col("sigma_parent") / F.col("sigma_child")
                          * (F.lit(1.0) + F.col("delta"))).alias("credit")))
        flows = keep(flows) if d % 8 else cut_lineage(flows)
        credits.append(flows.select("root", F.least("parent", "child").alias("src"),
                                    F.greatest("parent", "child").alias("dst"), "credit"))
        received = flows.groupBy("root", F.col("parent").alias("vertex")).agg(
            F.sum("credit").alias("delta"))
    if not credits:
        key = roots.schema["root"].dataType.simpleString()
        return roots.sparkSession.createDataFrame(
            [], f"root {key}, src {key}, dst {key}, credit double")
    return _union_all(credits)


def edge_betweenness(edges: DataFrame, root_batch: int | None = None) -> DataFrame:
    """(src, dst, betweenness) over all vertex pairs; not normalized.

    Credits of all roots are summed per edge and halved, since every pair
    is counted from both ends. Roots run in batches of ``root_batch``, by
    default as many as keep the vertices and edges of their searches within STATE_ROW_BUDGET.
    """
    edges = cut_lineage(canonical_edges(edges))
    # Dense long ids in id order: every shuffled (root, vertex) row gets
    # smaller, and src < dst still holds after encoding.
    verts = cut_lineage(dense_rank_index(vertices(edges).select("vertex"), ["vertex"], "vidx"))
    encoded = cut_lineage(
        edges.join(verts.select(F.col("vertex").alias("src"), F.col("vidx").alias("s")), "src")
        .join(verts.select(F.col("vertex").alias("dst"), F.col("vidx").alias("d")), "dst")
        .select(F.col("s").alias("src"), F.col("d").alias("dst")))
    n = verts.count()
    if root_batch is None:
        root_batch = max(1, STATE_ROW_BUDGET // max(n + encoded.count(), 1))
    held = []

    def hold(df: DataFrame) -> DataFrame:
        held.append(df.persist())
        return df

    partial = None
    for start in range(0, n, root_batch):
        roots = verts.where((F.col("vidx") >= start) & (F.col("vidx") < start + root_batch)) \
            .select(F.col("vidx").alias("root"))
        # A batch's edges are cached, not written: only its sums outlive it.
        part = (edge_credits(encoded, roots, hold).groupBy("src", "dst")
                .agg(F.sum("credit").alias("credit")))
        partial = part if partial is None else partial.unionByName(part)
        partial = cut_lineage(partial.groupBy("src", "dst").agg(F.sum("credit").alias("credit")))
        while held:
            held.pop().unpersist()
    if partial is None:
        return edges.select("src", "dst", F.lit(0.0).alias("betweenness"))
    scored = (encoded.join(partial, ["src", "dst"], "left")
              .join(verts.select(F.col("vidx").alias("src"), F.col("vertex").alias("src_id")), "src")
              .join(verts.select(F.col("vidx").alias("dst"), F.col("vertex").alias("dst_id")), "dst"))
    return scored.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"),
                         (F.coalesce("credit", F.lit(0.0)) / 2).alias("betweenness"))


def rank_edges(scores: DataFrame) -> DataFrame:
    """(rank, src, dst, betweenness): rank 1 = highest rounded score, ties by ids."""
    ordered = scores.withColumn("_neg", -F.round("betweenness", SCORE_PLACES))
    ranked = dense_rank_index(ordered, ["_neg", "src", "dst"], "_pos")
    return ranked.select((F.col("_pos") + 1).cast("int").alias("rank"), "src", "dst",
                         "betweenness")


def top_edges(scores: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` edges with the highest rounded betweenness, ties by (src, dst)."""
    return (scores.orderBy(F.desc(F.round("betweenness", SCORE_PLACES)), "src", "dst").limit(k)
            .select("src", "dst", "betweenness"))


def remove_edges(edges: DataFrame, cut: DataFrame) -> DataFrame:
    """Edges of ``edges`` that are not in ``cut`` (both canonical)."""
    return edges.join(cut.select("src", "dst"), ["src", "dst"], "left_anti")


def connected_components(edges: DataFrame, vertex_set: DataFrame | None = None) -> DataFrame:
    """(vertex, component): component = smallest vertex id connected to it.

    ``vertex_set`` (one column ``vertex``) adds vertices that may have no
    edge left; each such vertex is its own component.
    """
    with Scratch(edges.sparkSession) as scratch:
        current = scratch.store(canonical_edges(edges))
        steps = []
        while True:
            rank = lambda v: F.struct(F.xxhash64(F.lit(len(steps)), v).alias("rank"), F.col(v).alias("to"))
            # Stored steps join as plain tables, so Spark can split the edges of a hub.
            step, seen = scratch.measure(
                symmetrize(current).groupBy("src").agg(F.least(F.min(rank("dst")), rank("src")).alias("least"))
                .select(F.col("src").alias("vertex"), "least.to"), F.count("*").alias("n"))
            steps.append(step)
            if not seen["n"]:
                break
            src, dst = (step.withColumnsRenamed({"vertex": end, "to": f"{end}_to"}) for end in ("src", "dst"))
            current = scratch.store(canonical_edges(current.join(src, "src").join(dst, "dst").select(
                F.col("src_to").alias("src"), F.col("dst_to").alias("dst"))))
        roots = steps.pop()
        while steps:
            further = roots.select(F.col("vertex").alias("to"), F.col("to").alias("root"))
            roots = scratch.store(steps.pop().join(further, "to", "left").select(
                "vertex", F.coalesce("root", "to").alias("to")))
        names = scratch.store(roots.groupBy("to").agg(F.min("vertex").alias("component")))
        labels = cut_lineage(roots.join(names, "to").select("vertex", "component"))
    if vertex_set is not None:
        labels = (vertex_set.select("vertex").distinct()
                  .join(labels, "vertex", "left")
                  .select("vertex", F.coalesce("component", "vertex").alias("component")))
    return labels


def modularity(edges: DataFrame, members: DataFrame, community: str = "community") -> DataFrame:
    """(community, n_vertices, inner_edges, degree_sum, contribution, q).

    Degrees, m and inner edges come from ``edges`` (the original graph).
    """
    edges = cut_lineage(canonical_edges(edges))
    m = edges.count()
    labels = members.select("vertex", F.col(community).alias("community"))
    degs = vertices(edges).join(labels, "vertex")
    per = degs.groupBy("community").agg(F.count(F.lit(1)).alias("n_vertices"),
                                        F.sum("degree").alias("degree_sum"))
    inner = (edges.join(labels.withColumnRenamed("vertex", "src")
                        .withColumnRenamed("community", "c1"), "src")
             .join(labels.withColumnRenamed("vertex", "dst")
                   .withColumnRenamed("community", "c2"), "dst")
             .where(F.col("c1") == F.col("c2"))
             .groupBy(F.col("c1").alias("community"))
             .agg(F.count(F.lit(1)).alias("inner_edges")))
    m_lit = F.lit(float(max(m, 1)))
    scored = (per.join(inner, "community", "left")
              .select("community", "n_vertices",
                      F.coalesce("inner_edges", F.lit(0)).cast("long").alias("inner_edges"),
                      F.col("degree_sum").cast("long").alias("degree_sum"),
                      (F.coalesce("inner_edges", F.lit(0)) / m_lit
                       - F.pow(F.col("degree_sum") / (F.lit(2.0) * m_lit), 2))
                      .alias("contribution")))
    scored = cut_lineage(scored)
    q = scored.agg(F.sum("contribution")).first()[0] or 0.0
    return scored.withColumn("q", F.lit(float(q)))


def label_propagation(edges: DataFrame, rounds: int = 5) -> DataFrame:
    """(vertex, community) after ``rounds`` synchronous rounds.

    Every vertex starts with its own id and takes the label most common
    among its neighbours, ties to the smallest label.
    """
    directed = cut_lineage(_directed(edges))
    labels = cut_lineage(directed.select(F.col("vertex")).distinct()
                         .withColumn("label", F.col("vertex")))
    for _ in range(rounds):
        counts = (directed.join(labels.withColumnRenamed("vertex", "next"), "next")
                  .groupBy("vertex", "label").agg(F.count(F.lit(1)).alias("n")))
        best = counts.groupBy("vertex").agg(
            F.min(F.struct((-F.col("n")).alias("k"), F.col("label").alias("label")))
            .alias("best"))
        labels = cut_lineage(best.select("vertex", F.col("best.label").alias("label")))
    return labels.select("vertex", F.col("label").alias("community"))


def community_lists(members: DataFrame, community: str = "community") -> DataFrame:
    """(position, size, members): communities by size, then members as strings."""
    grouped = (members.groupBy(community)
               .agg(F.array_sort(F.collect_list("vertex")).alias("members"))
               .select(F.size("members").cast("long").alias("size"), "members"))
    ranked = dense_rank_index(grouped, ["size", "members"], "_pos")
    return ranked.select((F.col("_pos") + 1).alias("position"), "size", "members")
