"""Reference SQL (DuckDB dialect) for the clustering jobs.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns. Coordinates are unnested
into (point_id, dim, x) rows; summaries are (cluster, dim) aggregates.
Tests run them in DuckDB and compare with the Spark result.
"""

_POINTS = """
pts AS (SELECT DISTINCT point_id, label, features FROM feature_points WHERE len(features) = 10),
coords AS (SELECT point_id, label, generate_subscripts(features, 1) AS dim, unnest(features) AS x
           FROM pts)
"""


def _summaries(name: str, source: str, key: str) -> str:
    """(cid, dim, n, s, q, c, sg) per cluster and dimension of ``source``."""
    return f""",
{name} AS (
  SELECT cid, dim, n, s, q, s / n AS c, sqrt(greatest(q / n - (s / n) * (s / n), 0)) AS sg
  FROM (SELECT {key} AS cid, dim, count(*) AS n, sum(x) AS s, sum(x * x) AS q
        FROM {source} GROUP BY {key}, dim))
"""


def _distances(name: str, points: str, summ: str) -> str:
    """Diagonal Mahalanobis distance of every point of ``points`` to every cluster."""
    return f""",
{name} AS (
  SELECT point_id, cid,
         CASE WHEN count(t) = count(*) THEN sqrt(sum(t)) END AS distance
  FROM (SELECT p.point_id, m.cid,
               CASE WHEN m.sg = 0 THEN CASE WHEN p.x = m.c THEN 0.0 END
                    ELSE ((p.x - m.c) / m.sg) * ((p.x - m.c) / m.sg) END AS t
        FROM {points} p JOIN {summ} m ON m.dim = p.dim)
  GROUP BY point_id, cid)
"""


def _nearest(name: str, dists: str) -> str:
    return f""",
{name} AS (
  SELECT point_id, cid FROM {dists}
  WHERE distance IS NOT NULL AND distance < 2 * sqrt(10)
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, cid) = 1)
"""


_LABELS = (_POINTS + ", labelled AS (SELECT * FROM coords WHERE label >= 0)"
           + _summaries("summ", "labelled", "label"))

LOAD_POINTS = "WITH " + _POINTS + "SELECT point_id, label, features FROM pts"

LABEL_CLUSTER_SUMMARIES = "WITH " + _LABELS + """
SELECT CAST(cid AS INTEGER) AS cluster_id, max(n) AS n,
       list(s ORDER BY dim) AS sum, list(q ORDER BY dim) AS sumsq,
       list(c ORDER BY dim) AS centroid, list(sg ORDER BY dim) AS sigma
FROM summ GROUP BY cid
"""

MAHALANOBIS_TO_CLUSTERS = "WITH " + _LABELS + _distances("dists", "coords", "summ") + """
SELECT point_id, CAST(cid AS INTEGER) AS cluster_id, distance FROM dists
"""

_ROUTED = _LABELS + _distances("dists", "coords", "summ") + _nearest("best", "dists") + """,
routed AS (
  SELECT p.point_id, p.label, CASE WHEN b.cid IS NULL THEN 'RS' ELSE 'DS' END AS kind,
         CAST(coalesce(b.cid, -1) AS INTEGER) AS cluster_id
  FROM pts p LEFT JOIN best b USING (point_id))
"""

ROUTE_POINTS = "WITH " + _ROUTED + "SELECT point_id, kind, cluster_id FROM routed"

LABEL_NMI = "WITH " + _ROUTED + """,
tot AS (SELECT count(*) AS n FROM routed),
a AS (SELECT label, count(*) AS ai FROM routed GROUP BY label),
b AS (SELECT cluster_id, count(*) AS bj FROM routed GROUP BY cluster_id),
cont AS (SELECT label, cluster_id, count(*) AS nij FROM routed GROUP BY label, cluster_id),
mi AS (SELECT sum(nij / (SELECT n FROM tot) * ln((SELECT n FROM tot) * nij / (ai * bj))) AS i
       FROM cont JOIN a USING (label) JOIN b USING (cluster_id)),
ht AS (SELECT -sum(ai / (SELECT n FROM tot) * ln(ai / (SELECT n FROM tot))) AS h FROM a),
hp AS (SELECT -sum(bj / (SELECT n FROM tot) * ln(bj / (SELECT n FROM tot))) AS h FROM b)
SELECT (SELECT n FROM tot) AS n,
       CASE WHEN (ht.h + hp.h) / 2 <= 1e-15 THEN 1.0
            ELSE least(1.0, greatest(0.0, mi.i / ((ht.h + hp.h) / 2))) END AS nmi
FROM mi, ht, hp
"""

UPDATE_SUMMARIES = """
WITH tp AS (SELECT DISTINCT point_id, label, features, measured_at FROM feature_points
            WHERE len(features) = 10),
tc AS (SELECT point_id, label, measured_at, generate_subscripts(features, 1) AS dim,
              unnest(features) AS x FROM tp),
early AS (SELECT * FROM tc WHERE measured_at < TIMESTAMP '2017-01-01' AND label >= 0),
later AS (SELECT * FROM tc WHERE NOT (measured_at < TIMESTAMP '2017-01-01'))
""" + _summaries("seeds", "early", "label") + _distances("dists", "later", "seeds") \
    + _nearest("best", "dists") + """,
added AS (SELECT b.cid, l.dim, count(*) AS n, sum(l.x) AS s, sum(l.x * l.x) AS q
          FROM later l JOIN best b USING (point_id) GROUP BY b.cid, l.dim),
retained AS (SELECT count(DISTINCT point_id) AS r FROM later
             WHERE point_id NOT IN (SELECT point_id FROM best))
SELECT CAST(s.cid AS INTEGER) AS cluster_id, max(s.n + coalesce(a.n, 0)) AS n,
       list(s.s + coalesce(a.s, 0) ORDER BY s.dim) AS sum,
       list(s.q + coalesce(a.q, 0) ORDER BY s.dim) AS sumsq,
       (SELECT r FROM retained) AS n_retained
FROM seeds s LEFT JOIN added a ON a.cid = s.cid AND a.dim = s.dim
GROUP BY s.cid
"""


def _one_sided(name: str, from_summ: str, to_summ: str, pair_filter: str) -> str:
    """Distance of each ``from`` centroid to each ``to`` cluster."""
    return f""",
{name} AS (
  SELECT f.cid AS id_from, t.cid AS id_to,
         CASE WHEN count(CASE WHEN t.sg = 0 AND f.c <> t.c THEN 1 END) = 0
              THEN sqrt(sum(CASE WHEN t.sg = 0 THEN 0.0
                                 ELSE ((f.c - t.c) / t.sg) * ((f.c - t.c) / t.sg) END)) END AS d
  FROM {from_summ} f JOIN {to_summ} t ON t.dim = f.dim AND {pair_filter}
  GROUP BY f.cid, t.cid)
"""


CLUSTER_DISTANCES = "WITH " + _LABELS + _one_sided("one", "summ", "summ", "f.cid <> t.cid") + """
SELECT CAST(a.id_from AS INTEGER) AS id_1, CAST(a.id_to AS INTEGER) AS id_2,
       CASE WHEN a.d IS NULL THEN b.d WHEN b.d IS NULL THEN a.d ELSE least(a.d, b.d) END AS distance
FROM one a JOIN one b ON b.id_from = a.id_to AND b.id_to = a.id_from
WHERE a.id_from < a.id_to
"""

ABSORB_CLUSTERS = "WITH " + _POINTS + """,
even AS (SELECT * FROM coords WHERE point_id % 2 = 0 AND label >= 0),
odd AS (SELECT * FROM coords WHERE point_id % 2 = 1)
""" + _summaries("main", "even", "label") + _summaries("mini", "odd", "label") \
    + _one_sided("one", "mini", "main", "TRUE") + """,
best AS (SELECT id_from, id_to FROM one WHERE d IS NOT NULL AND d < 2 * sqrt(10)
         QUALIFY row_number() OVER (PARTITION BY id_from ORDER BY d, id_to) = 1),
sizes AS (SELECT cid, max(n) AS n FROM mini GROUP BY cid)
SELECT CAST(s.cid AS INTEGER) AS mini_label, s.n, CAST(coalesce(b.id_to, -1) AS INTEGER) AS cluster_id
FROM sizes s LEFT JOIN best b ON b.id_from = s.cid
"""
