"""Reference SQL (DuckDB dialect) for the rating prediction jobs.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns. Tests run them in DuckDB
and compare with the Spark result. Co-rating sums below 1e-12 count as
zero on both sides, as in the Spark job.
"""

_BASE = """
per_review AS (
  SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews
  WHERE stars IS NOT NULL AND stars BETWEEN 1 AND 5),
train AS (
  SELECT user_id, business_id, avg(stars) AS rating FROM per_review
  GROUP BY user_id, business_id),
bstats AS (SELECT business_id, avg(rating) AS mean, count(*) AS n FROM train GROUP BY business_id),
ustats AS (SELECT user_id, avg(rating) AS mean, count(*) AS n FROM train GROUP BY user_id),
req AS (SELECT DISTINCT user_id, business_id FROM rating_requests),
truth AS (SELECT user_id, business_id, avg(stars) AS truth FROM rating_requests
          GROUP BY user_id, business_id)
"""

# Needed pairs, co-rating sums, weights and neighbour predictions.
_NEIGHBOURS = _BASE + """,
open_req AS (
  SELECT r.user_id, r.business_id FROM req r
  WHERE r.user_id IN (SELECT user_id FROM ustats)
    AND r.business_id IN (SELECT business_id FROM bstats)
    AND NOT EXISTS (SELECT 1 FROM train t
                    WHERE t.user_id = r.user_id AND t.business_id = r.business_id)),
neigh AS (
  SELECT o.user_id, o.business_id, t.business_id AS neighbour, t.rating
  FROM open_req o JOIN train t ON t.user_id = o.user_id AND t.business_id <> o.business_id),
pairs AS (SELECT DISTINCT business_id AS b1, neighbour AS b2 FROM neigh),
centred AS (
  SELECT t.user_id, t.business_id, t.rating - s.mean AS c FROM train t JOIN bstats s USING (business_id)),
co AS (
  SELECT p.b1, p.b2, count(*) AS n_common, sum(x.c * y.c) AS num,
         sum(x.c * x.c) AS d1, sum(y.c * y.c) AS d2
  FROM pairs p JOIN centred x ON x.business_id = p.b1
  JOIN centred y ON y.business_id = p.b2 AND y.user_id = x.user_id
  GROUP BY p.b1, p.b2),
corr AS (
  SELECT p.b1, p.b2, coalesce(n_common, 0) AS n_common, coalesce(num, 0.0) AS num,
         coalesce(d1, 0.0) AS den_1, coalesce(d2, 0.0) AS den_2,
         CASE WHEN d1 > 1e-12 AND d2 > 1e-12 THEN num / sqrt(d1 * d2) END AS pearson
  FROM pairs p LEFT JOIN co USING (b1, b2)),
weights AS (
  SELECT c.b1, c.b2,
         least(1.0, greatest(0.0, coalesce(pearson, 1 - abs(s1.mean - s2.mean) / 2))) AS weight
  FROM corr c JOIN bstats s1 ON s1.business_id = c.b1 JOIN bstats s2 ON s2.business_id = c.b2),
nb AS (
  SELECT n.user_id, n.business_id, sum(n.rating * w.weight) AS num,
         sum(w.weight) AS weight_sum, count(*) AS n_neighbours
  FROM neigh n JOIN weights w ON w.b1 = n.business_id AND w.b2 = n.neighbour
  GROUP BY n.user_id, n.business_id)
"""


def _cascade(both_new: float, zero_weight: float) -> str:
    return f""",
cf AS (
  SELECT r.user_id, r.business_id,
    CASE WHEN u.mean IS NULL AND b.mean IS NULL THEN 'both_new'
         WHEN u.mean IS NULL THEN 'new_user'
         WHEN b.mean IS NULL THEN 'new_business'
         WHEN t.rating IS NOT NULL THEN 'rated'
         WHEN coalesce(nb.weight_sum, 0) <= 0 THEN 'zero_weight'
         ELSE 'neighbours' END AS branch,
    CASE WHEN u.mean IS NULL AND b.mean IS NULL THEN {both_new}
         WHEN u.mean IS NULL THEN b.mean
         WHEN b.mean IS NULL THEN u.mean
         WHEN t.rating IS NOT NULL THEN t.rating
         WHEN coalesce(nb.weight_sum, 0) <= 0 THEN {zero_weight}
         ELSE nb.num / nb.weight_sum END AS prediction
  FROM req r LEFT JOIN ustats u USING (user_id) LEFT JOIN bstats b USING (business_id)
  LEFT JOIN train t USING (user_id, business_id) LEFT JOIN nb USING (user_id, business_id))
"""


USER_RATING_HISTORIES = "WITH " + _BASE + """
SELECT user_id, list_sort(list({'business_id': business_id, 'rating': rating})) AS history,
       count(*) AS n
FROM train GROUP BY user_id
"""

BUSINESS_RATING_HISTORIES = "WITH " + _BASE + """
SELECT business_id, list_sort(list({'user_id': user_id, 'rating': rating})) AS history,
       count(*) AS n
FROM train GROUP BY business_id
"""

BUSINESS_RATING_STATS = "WITH " + _BASE + "SELECT business_id, mean, n FROM bstats"

USER_RATING_STATS = "WITH " + _BASE + "SELECT user_id, mean, n FROM ustats"

ITEM_PAIR_CORRELATIONS = "WITH " + _NEIGHBOURS + """
SELECT b1 AS business_1, b2 AS business_2, n_common, num, den_1, den_2, pearson FROM corr
"""

ITEM_PAIR_WEIGHTS = "WITH " + _NEIGHBOURS + """
SELECT b1 AS business_1, b2 AS business_2, weight FROM weights
"""

NEIGHBOUR_PREDICTIONS = "WITH " + _NEIGHBOURS + """
SELECT user_id, business_id, CASE WHEN weight_sum > 0 THEN num / weight_sum END AS prediction,
       weight_sum, n_neighbours
FROM nb
"""

CF_BRANCH_COUNTS = "WITH " + _NEIGHBOURS + _cascade(3.0, 0.5) + """
SELECT branch, count(*) AS n FROM cf GROUP BY branch
"""

ITEM_CF_PREDICTIONS = "WITH " + _NEIGHBOURS + _cascade(3.0, 0.5) + """
SELECT user_id, business_id, CAST(prediction AS DOUBLE) AS prediction FROM cf
"""

BASELINE_RMSE = "WITH " + _BASE + """,
g AS (SELECT avg(rating) AS g FROM train)
SELECT count(*) AS n,
       sqrt(avg(power(coalesce(b.mean, (SELECT g FROM g)) - t.truth, 2))) AS rmse
FROM truth t LEFT JOIN bstats b USING (business_id)
WHERE t.truth IS NOT NULL
"""

RATING_FEATURES = """
WITH truth AS (SELECT user_id, business_id, avg(stars) AS label FROM rating_requests
               GROUP BY user_id, business_id),
u AS (SELECT DISTINCT user_id, average_stars AS stars, CAST(review_count AS DOUBLE) AS rc
      FROM user_profiles),
b AS (SELECT business_id, stars, CAST(review_count AS DOUBLE) AS rc FROM business_profiles)
SELECT t.user_id, t.business_id,
       coalesce(u.stars, 2.5) AS user_stars, coalesce(u.rc, 10.0) AS user_review_count,
       coalesce(b.stars, 2.5) AS business_stars, coalesce(b.rc, 10.0) AS business_review_count,
       t.label
FROM truth t LEFT JOIN u USING (user_id) LEFT JOIN b USING (business_id)
"""

PAIR_SUPPORT = "WITH " + _BASE + """
SELECT r.user_id, r.business_id, b.n AS n_business, u.n AS n_user
FROM req r JOIN bstats b USING (business_id) JOIN ustats u USING (user_id)
"""

# Gate: both sides need 250 training ratings; the stand-in model is the site stars.
HYBRID_BLEND = "WITH " + _NEIGHBOURS + _cascade(2.5, 0.0) + """
SELECT cf.user_id, cf.business_id, CAST(cf.prediction AS DOUBLE) AS cf,
       coalesce(bp.stars, 2.5) AS model,
       CASE WHEN u.n >= 250 AND b.n >= 250 THEN 'blend' ELSE 'model' END AS tier,
       CASE WHEN u.n >= 250 AND b.n >= 250
            THEN 0.05 * cf.prediction + 0.95 * coalesce(bp.stars, 2.5)
            ELSE coalesce(bp.stars, 2.5) END AS prediction
FROM cf LEFT JOIN business_profiles bp USING (business_id)
LEFT JOIN ustats u USING (user_id) LEFT JOIN bstats b USING (business_id)
"""

_HISTORY = """
WITH r AS (SELECT DISTINCT review_id, user_id, business_id, review_date, stars FROM reviews WHERE stars BETWEEN 1 AND 5)
"""

POINT_IN_TIME_RATING_FEATURES = _HISTORY + """
SELECT review_id, coalesce(avg(stars) OVER u, 2.5) AS user_stars,
       CASE WHEN count(*) OVER u = 0 THEN 10 ELSE count(*) OVER u END AS user_review_count,
       coalesce(avg(stars) OVER b, 2.5) AS business_stars,
       CASE WHEN count(*) OVER b = 0 THEN 10 ELSE count(*) OVER b END AS business_review_count, stars AS label
FROM r
WINDOW u AS (PARTITION BY user_id ORDER BY review_date
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       b AS (PARTITION BY business_id ORDER BY review_date
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

_RECOMMENDED = _BASE + """,
c AS (SELECT t.user_id, t.business_id, t.rating, t.rating - b.mean AS c, b.mean
      FROM train t JOIN bstats b USING (business_id)),
sums AS (
  SELECT x.business_id AS b1, y.business_id AS b2, sum(x.c * y.c) AS num, sum(x.c * x.c) AS d1, sum(y.c * y.c) AS d2,
         any_value(x.mean) AS m1, any_value(y.mean) AS m2
  FROM c x JOIN c y ON x.user_id = y.user_id AND x.business_id <> y.business_id
  GROUP BY ALL HAVING count(*) >= 5),
w AS (SELECT b1, b2, least(1.0, CASE WHEN d1 > 1e-9 AND d2 > 1e-9 THEN num / sqrt(d1 * d2)
                                     ELSE 1 - abs(m1 - m2) / 2 END) AS w FROM sums),
found AS (
  SELECT c.user_id, w.b2 AS business_id, sum(c.rating * w.w) / sum(w.w) AS prediction, count(*) AS n_neighbours
  FROM c JOIN w ON w.b1 = c.business_id AND w.w > 1e-9
  WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.user_id = c.user_id AND r.business_id = w.b2)
  GROUP BY ALL HAVING count(*) >= 3),
recommended AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
           ORDER BY round(prediction, 9) DESC, n_neighbours DESC, business_id) AS INTEGER) AS rank,
         business_id, prediction, n_neighbours
  FROM found QUALIFY rank <= 10)
"""

BUSINESS_RECOMMENDATIONS = "WITH " + _RECOMMENDED + "SELECT * FROM recommended"

# The recommendations see the lines before the latest year only.
RECOMMENDATION_BACKTEST = """
WITH lines AS (SELECT * FROM main.reviews),
cutoff AS (SELECT date_trunc('year', max(review_date)) AS day FROM lines),
reviews AS (SELECT * FROM lines WHERE review_date < (SELECT day FROM cutoff)),
""" + _RECOMMENDED + """,
seen AS (SELECT DISTINCT user_id, business_id FROM reviews),
new AS (SELECT DISTINCT user_id, business_id FROM lines WHERE review_date >= (SELECT day FROM cutoff)
        EXCEPT SELECT * FROM seen),
popular AS (SELECT business_id, count(*) AS n FROM seen GROUP BY ALL),
lists AS (
  SELECT u.user_id, p.business_id FROM (SELECT DISTINCT user_id FROM new) u, popular p
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.business_id = p.business_id)
  QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY p.n DESC, p.business_id) <= 10)
SELECT n.user_id, count(*) AS n_new, count(r.business_id) AS hits, count(l.business_id) AS popular_hits
FROM new n LEFT JOIN recommended r USING (user_id, business_id) LEFT JOIN lists l USING (user_id, business_id)
WHERE n.user_id IN (SELECT user_id FROM recommended)
GROUP BY n.user_id
"""
