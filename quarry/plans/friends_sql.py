"""Reference SQL (DuckDB dialect) for the friendship-graph jobs.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns. Search is written as
plain reachability and walk closures, which are quadratic and only meant
for test-sized graphs. Tests run them in DuckDB and compare with Spark.
"""

_EDGES = """
e AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
      FROM friend_links WHERE src <> dst),
sym AS (SELECT src, dst FROM e UNION ALL SELECT dst AS src, src AS dst FROM e),
deg AS (SELECT src AS vertex, count(*) AS degree FROM sym GROUP BY src)
"""

_HUBS = _EDGES + """,
hubs AS (SELECT vertex AS root FROM deg ORDER BY degree DESC, vertex LIMIT 3)
"""

LOAD_FRIEND_EDGES = "WITH " + _EDGES + "SELECT src, dst FROM e"

GRAPH_VERTICES = "WITH " + _EDGES + "SELECT vertex, degree FROM deg"

SYMMETRIC_EDGES = "WITH " + _EDGES + "SELECT src, dst FROM sym"

VERTEX_ADJACENCY = "WITH " + _EDGES + """
SELECT src AS vertex, list_sort(list(dst)) AS neighbours, count(*) AS degree
FROM sym GROUP BY src
"""

REACHABLE_FROM_HUBS = "WITH RECURSIVE " + _HUBS + """,
reach(root, vertex) AS (
  SELECT root, root FROM hubs
  UNION SELECT r.root, s.dst FROM reach r JOIN sym s ON s.src = r.vertex)
SELECT root, vertex FROM reach
"""

# Depth: shortest walk length (walks are bounded by the vertex count).
# Paths: level by level, the sum over parents one level up.
SHORTEST_PATH_DAG = "WITH RECURSIVE " + _HUBS + """,
walk(root, vertex, depth) AS (
  SELECT root, root, 0 FROM hubs
  UNION SELECT w.root, s.dst, w.depth + 1 FROM walk w JOIN sym s ON s.src = w.vertex
  WHERE w.depth < (SELECT count(*) FROM deg)),
dist AS (SELECT root, vertex, min(depth) AS depth FROM walk GROUP BY root, vertex),
sp(root, vertex, depth, n_paths) AS (
  SELECT root, root, 0, CAST(1.0 AS DOUBLE) FROM hubs
  UNION ALL
  SELECT d.root, d.vertex, d.depth, sum(p.n_paths)
  FROM sp p JOIN sym s ON s.src = p.vertex
  JOIN dist d ON d.root = p.root AND d.vertex = s.dst AND d.depth = p.depth + 1
  GROUP BY d.root, d.vertex, d.depth),
par AS (
  SELECT d.root, d.vertex, list_sort(list(q.vertex)) AS parents
  FROM dist d JOIN sym s ON s.dst = d.vertex
  JOIN dist q ON q.root = d.root AND q.vertex = s.src AND q.depth = d.depth - 1
  GROUP BY d.root, d.vertex)
SELECT sp.root, sp.vertex, CAST(sp.depth AS INTEGER) AS depth, sp.n_paths,
       coalesce(par.parents, CAST([] AS VARCHAR[])) AS parents
FROM sp LEFT JOIN par USING (root, vertex)
"""

_COMPONENTS = """,
reach(a, b) AS (SELECT src, dst FROM sym UNION SELECT r.a, s.dst FROM reach r JOIN sym s ON s.src = r.b),
comp AS (SELECT a AS vertex, least(a, min(b)) AS component FROM reach GROUP BY a)
"""

CONNECTED_COMPONENTS = "WITH RECURSIVE " + _EDGES + _COMPONENTS + """
SELECT vertex, component FROM comp
"""

COMMUNITY_LISTS = "WITH RECURSIVE " + _EDGES + _COMPONENTS + """,
lists AS (SELECT list_sort(list(vertex)) AS members, count(*) AS size FROM comp GROUP BY component)
SELECT row_number() OVER (ORDER BY size, members) AS position, size, members FROM lists
"""


def _label_rounds(rounds: int) -> str:
    parts = [", l0 AS (SELECT vertex, vertex AS label FROM deg)"]
    for i in range(1, rounds + 1):
        parts.append(f""",
l{i} AS (
  SELECT vertex, label FROM (
    SELECT s.src AS vertex, l.label, count(*) AS n
    FROM sym s JOIN l{i - 1} l ON l.vertex = s.dst GROUP BY s.src, l.label)
  QUALIFY row_number() OVER (PARTITION BY vertex ORDER BY n DESC, label) = 1)""")
    return "".join(parts) + "\n"


LABEL_PROPAGATION_COMMUNITIES = "WITH " + _EDGES + _label_rounds(5) + """
SELECT vertex, label AS community FROM l5
"""

COMMUNITY_MODULARITY = "WITH " + _EDGES + _label_rounds(5) + """,
m AS (SELECT count(*) AS m FROM e),
per AS (SELECT l.label AS community, count(*) AS n_vertices, sum(d.degree) AS degree_sum
        FROM l5 l JOIN deg d USING (vertex) GROUP BY l.label),
inner_e AS (SELECT a.label AS community, count(*) AS inner_edges
            FROM e JOIN l5 a ON a.vertex = e.src JOIN l5 b ON b.vertex = e.dst
            WHERE a.label = b.label GROUP BY a.label),
scored AS (
  SELECT community, n_vertices, coalesce(inner_edges, 0) AS inner_edges,
         CAST(degree_sum AS BIGINT) AS degree_sum,
         coalesce(inner_edges, 0) / (SELECT m FROM m)
           - power(degree_sum / (2.0 * (SELECT m FROM m)), 2) AS contribution
  FROM per LEFT JOIN inner_e USING (community))
SELECT community, n_vertices, inner_edges, degree_sum, contribution,
       sum(contribution) OVER () AS q
FROM scored
"""

COMMUNITY_FAVOURITES = "WITH " + _EDGES + _label_rounds(5) + """,
r AS (SELECT DISTINCT l.vertex, l.label, v.business_id FROM l5 l JOIN reviews v ON v.user_id = l.vertex),
c AS (SELECT label AS community, business_id, count(*) AS n_reviewers FROM r GROUP BY ALL),
o AS (SELECT business_id, count(*) AS n FROM r GROUP BY ALL),
s AS (SELECT label AS community, count(*) AS m FROM l5 GROUP BY ALL),
f AS (SELECT community, business_id, n_reviewers,
             (n_reviewers / m) / (n / (SELECT count(*) FROM l5)) AS lift
      FROM c JOIN o USING (business_id) JOIN s USING (community)
      WHERE n_reviewers >= 3 AND n_reviewers * (SELECT count(*) FROM l5) > n * m)
SELECT community, CAST(row_number() OVER (PARTITION BY community
         ORDER BY round(lift, 9) DESC, n_reviewers DESC, business_id) AS INTEGER) AS rank,
       business_id, n_reviewers, lift
FROM f QUALIFY rank <= 10
"""
