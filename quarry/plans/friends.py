"""Jobs over the friendship graph of the review site.

The graph is undirected and simple: each unordered pair of distinct user ids
linked in either direction is one edge (src < dst), whatever the repeats,
directions or link times of its lines. Vertices are the endpoints of edges.
Hubs are the three vertices of highest degree, ties to the smaller id.

Every job takes the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import communities
from quarry.operators import graph as gr
from quarry.session import cut_lineage
from quarry.sources import sinks
from quarry.sources.tables import load_friend_edges as _load_edges
from quarry.sources.tables import load_reviews

N_HUBS = 3
N_TOP_EDGES = 10
LP_ROUNDS = 5
MIN_FANS, N_FAVOURITES = 3, 10


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple undirected edge list (src < dst) of the friendship lines."""
    return _load_edges(spark, _path(data_dir, "friend_links")).rows


def load_friend_edges_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of dropped self-links and collapsed repeats."""
    return _load_edges(spark, _path(data_dir, "friend_links")).report


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(load_friend_edges(spark, data_dir))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user in the graph with the number of distinct friends."""
    return gr.vertices(load_friend_edges(spark, data_dir))


def symmetric_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every friendship in both directions."""
    return gr.symmetrize(load_friend_edges(spark, data_dir))


def vertex_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sorted friend list and its length."""
    return gr.adjacency(load_friend_edges(spark, data_dir))


def _hubs(edges: DataFrame) -> DataFrame:
    return cut_lineage(gr.top_degree_roots(edges, N_HUBS))


def reachable_from_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(root, vertex) for every user reachable from each hub."""
    edges = _edges(spark, data_dir)
    return gr.reachable(edges, _hubs(edges))


def shortest_path_dag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, number of shortest paths and parents of every user seen from each hub."""
    edges = _edges(spark, data_dir)
    return gr.shortest_paths(edges, _hubs(edges))


def edge_credits_from_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hub shortest-path credit of every edge, where positive."""
    edges = _edges(spark, data_dir)
    credits = gr.edge_credits(edges, _hubs(edges))
    return (credits.groupBy("root", "src", "dst").agg(F.sum("credit").alias("credit"))
            .where(F.col("credit") > 0))


def edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst, betweenness) of every friendship."""
    return gr.edge_betweenness(_edges(spark, data_dir))


def run_edge_betweenness_report(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write ``('src', 'dst'), score`` lines, highest first; return the edge count."""
    scores = cut_lineage(edge_betweenness(spark, data_dir))
    sinks.write_betweenness(scores, out_dir)
    return scores.count()


def top_betweenness_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten friendships of highest betweenness with their rank."""
    scores = edge_betweenness(spark, data_dir)
    top = gr.top_edges(scores, N_TOP_EDGES)
    return gr.rank_edges(top)


def graph_without_top_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the graph after removing its highest-betweenness edge."""
    edges = _edges(spark, data_dir)
    cut = gr.top_edges(cut_lineage(gr.edge_betweenness(edges)), 1)
    rest = gr.remove_edges(edges, cut)
    verts = gr.vertices(edges).select("vertex")
    comps = gr.connected_components(rest, verts)
    return comps.select("vertex", "component")


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user labelled with the smallest id of its component."""
    return gr.connected_components(_edges(spark, data_dir))


def label_propagation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities after five synchronous rounds of label propagation."""
    return gr.label_propagation(_edges(spark, data_dir), LP_ROUNDS)


def run_label_propagation_communities(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write one line of quoted ids per community; return the community count."""
    members = cut_lineage(label_propagation_communities(spark, data_dir))
    sinks.write_communities(members, out_dir)
    return members.select("community").distinct().count()


def community_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity of each label-propagation community and in total."""
    edges = _edges(spark, data_dir)
    members = cut_lineage(gr.label_propagation(edges, LP_ROUNDS))
    return gr.modularity(edges, members)


def community_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components as sorted member lists in report order."""
    comps = gr.connected_components(_edges(spark, data_dir))
    return gr.community_lists(comps, "component")


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of high modularity, and the modularity of the whole partition."""
    return communities.modularity_communities(load_friend_edges(spark, data_dir))


def run_modularity_communities(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write one line of quoted ids per community; return their number and the modularity."""
    members = cut_lineage(modularity_communities(spark, data_dir))
    sinks.write_communities(members.drop("q"), out_dir)
    return members.agg(F.count_distinct("community").alias("communities"), F.max("q").alias("q")).first().asDict()


def edge_betweenness_in_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """(component, src, dst, betweenness) of every friendship.

    Shortest paths never leave a component, so the scores are those of the whole graph.
    """
    edges = _edges(spark, data_dir)
    comps = gr.connected_components(edges).withColumnRenamed("vertex", "src")
    return gr.edge_betweenness(edges).join(comps, "src").select("component", "src", "dst", "betweenness")


def community_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten businesses that each label-propagation community reviews more than other users do."""
    members = cut_lineage(label_propagation_communities(spark, data_dir)).withColumnRenamed("vertex", "user_id")
    reviewed = load_reviews(spark, _path(data_dir, "reviews")).select("user_id", "business_id").distinct()
    inside = reviewed.join(members, "user_id").groupBy("community", "business_id").agg(F.count("*").alias("n_reviewers"))
    inside = cut_lineage(inside)
    overall = inside.groupBy("business_id").agg(F.sum("n_reviewers").alias("n"))
    sizes = members.groupBy("community").agg(F.count("*").alias("m"))
    everybody = members.count()
    lift = (F.col("n_reviewers") / F.col("m")) / (F.col("n") / everybody)
    best = Window.partitionBy("community").orderBy(F.desc(F.round("lift", 9)), F.desc("n_reviewers"), "business_id")
    return (inside.where(F.col("n_reviewers") >= MIN_FANS).join(overall, "business_id").join(sizes, "community")
            .where(F.col("n_reviewers") * everybody > F.col("n") * F.col("m"))
            .withColumn("lift", lift).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= N_FAVOURITES).select("community", "rank", "business_id", "n_reviewers", "lift"))
