"""Reference SQL (DuckDB dialect) for the review-site loader and similarity jobs.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns. Tests run them in DuckDB
and compare with the Spark result.
"""

# Training ratings: valid stars, a review_id once, mean per (user, business).
_TRAIN = """
per_review AS (
  SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews
  WHERE stars IS NOT NULL AND stars BETWEEN 1 AND 5),
train AS (
  SELECT user_id, business_id, avg(stars) AS rating, count(*) AS n_reviews
  FROM per_review GROUP BY user_id, business_id)
"""

LOAD_RATINGS = "WITH " + _TRAIN + "SELECT user_id, business_id, rating, n_reviews FROM train"

LOAD_USER_PROFILES = """
SELECT DISTINCT user_id, CAST(average_stars AS DOUBLE) AS stars,
       CAST(review_count AS DOUBLE) AS review_count
FROM user_profiles
"""

LOAD_BUSINESS_PROFILES = """
SELECT business_id, CAST(stars AS DOUBLE) AS stars, CAST(review_count AS DOUBLE) AS review_count
FROM business_profiles
"""

ENTITY_COUNTS = """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses,
       count(*) AS n_lines
FROM reviews
"""

ENCODE_USER_IDS = """
SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS idx
FROM (SELECT DISTINCT user_id FROM reviews)
"""

ENCODE_BUSINESS_IDS = """
SELECT business_id, row_number() OVER (ORDER BY business_id) - 1 AS idx
FROM (SELECT DISTINCT business_id FROM reviews)
"""

MEMBER_SETS = """
SELECT business_id, list_sort(list(DISTINCT user_id)) AS members,
       count(DISTINCT user_id) AS size
FROM reviews GROUP BY business_id
"""

# All-pairs Jaccard by brute force over shared reviewers.
EXACT_SIMILAR_BUSINESS_PAIRS = """
WITH m AS (SELECT DISTINCT business_id AS b, user_id AS u FROM reviews),
s AS (SELECT b, count(*) AS n FROM m GROUP BY b),
common AS (
  SELECT x.b AS b1, y.b AS b2, count(*) AS nc
  FROM m x JOIN m y ON x.u = y.u AND x.b < y.b GROUP BY x.b, y.b)
SELECT b1 AS business_id_1, b2 AS business_id_2,
       nc / (s1.n + s2.n - nc) AS similarity, nc AS n_common
FROM common JOIN s s1 ON s1.b = b1 JOIN s s2 ON s2.b = b2
WHERE nc / (s1.n + s2.n - nc) >= 0.5
"""

SAME_NAME_LISTING_OVERLAP = """
WITH p AS (
  SELECT business_id, lower(trim(name)) AS nk, lower(trim(city)) AS ck FROM business_profiles),
pairs AS (
  SELECT a.business_id AS b1, c.business_id AS b2
  FROM p a JOIN p c ON a.nk = c.nk AND a.ck = c.ck AND a.business_id < c.business_id),
m AS (SELECT DISTINCT business_id AS b, user_id AS u FROM reviews),
s AS (SELECT p.business_id AS b, count(m.u) AS n FROM p LEFT JOIN m ON m.b = p.business_id
      GROUP BY p.business_id),
common AS (
  SELECT b1, b2, count(*) AS nc FROM pairs
  JOIN m x ON x.b = b1 JOIN m y ON y.b = b2 AND y.u = x.u GROUP BY b1, b2)
SELECT pairs.b1 AS business_id_1, pairs.b2 AS business_id_2,
       coalesce(nc, 0) AS n_common, s1.n + s2.n - coalesce(nc, 0) AS n_union,
       CASE WHEN s1.n + s2.n - coalesce(nc, 0) > 0
            THEN coalesce(nc, 0) / (s1.n + s2.n - coalesce(nc, 0)) END AS similarity
FROM pairs LEFT JOIN common USING (b1, b2)
JOIN s s1 ON s1.b = pairs.b1 JOIN s s2 ON s2.b = pairs.b2
"""

# Links of Jaccard >= 0.5 between active users, then reachability closure.
SIMILAR_USER_GROUPS = """
WITH RECURSIVE m AS (SELECT DISTINCT user_id AS u, business_id AS b FROM reviews),
act AS (SELECT u, count(*) AS n FROM m GROUP BY u HAVING count(*) >= 5),
ma AS (SELECT m.u, m.b FROM m JOIN act USING (u)),
common AS (
  SELECT x.u AS u1, y.u AS u2, count(*) AS nc
  FROM ma x JOIN ma y ON x.b = y.b AND x.u < y.u GROUP BY x.u, y.u),
links AS (
  SELECT u1, u2 FROM common JOIN act a1 ON a1.u = u1 JOIN act a2 ON a2.u = u2
  WHERE nc / (a1.n + a2.n - nc) >= 0.5),
e AS (SELECT u1 AS a, u2 AS b FROM links UNION SELECT u2, u1 FROM links),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a),
grp AS (SELECT a AS user_id, least(a, min(b)) AS g FROM reach GROUP BY a)
SELECT user_id, g AS "group", count(*) OVER (PARTITION BY g) AS group_size FROM grp
"""

SIMILAR_BUSINESS_GROUPS = """
WITH RECURSIVE m AS (SELECT DISTINCT business_id AS b, user_id AS u FROM reviews),
s AS (SELECT b, count(*) AS n FROM m GROUP BY b),
common AS (
  SELECT x.b AS b1, y.b AS b2, count(*) AS nc
  FROM m x JOIN m y ON x.u = y.u AND x.b < y.b GROUP BY x.b, y.b),
links AS (
  SELECT b1, b2 FROM common JOIN s s1 ON s1.b = b1 JOIN s s2 ON s2.b = b2
  WHERE nc / (s1.n + s2.n - nc) >= 0.5),
e AS (SELECT b1 AS a, b2 AS b FROM links UNION SELECT b2, b1 FROM links),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a),
grp AS (SELECT a AS business_id, least(a, min(b)) AS g FROM reach GROUP BY a)
SELECT business_id, g AS "group", count(*) OVER (PARTITION BY g) AS group_size FROM grp
"""

COORDINATED_REVIEWERS = """
WITH v AS (SELECT DISTINCT user_id, business_id, review_date FROM reviews),
n AS (SELECT user_id, count(DISTINCT business_id) AS n FROM v GROUP BY user_id),
p AS (SELECT a.user_id AS user_id_1, b.user_id AS user_id_2, count(DISTINCT a.business_id) AS n_businesses
      FROM v a JOIN v b ON a.business_id = b.business_id AND a.user_id < b.user_id
       AND b.review_date BETWEEN a.review_date - INTERVAL 30 DAYS AND a.review_date + INTERVAL 30 DAYS
      GROUP BY ALL HAVING count(DISTINCT a.business_id) >= 3)
SELECT user_id_1, user_id_2, n_businesses, n_businesses / least(a.n, b.n) AS share
FROM p JOIN n a ON a.user_id = user_id_1 JOIN n b ON b.user_id = user_id_2
"""
