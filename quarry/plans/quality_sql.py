"""Reference SQL (DuckDB dialect) for the input quality report."""

INPUT_QUALITY_REPORT = """
WITH p AS (
  SELECT CAST(try_strptime(trim(txn_date), '%m/%d/%Y') AS DATE) AS d,
         CASE WHEN regexp_full_match(trim(customer_id), '[0-9]+') THEN 1 END AS c
  FROM purchases),
r AS (SELECT review_id, stars FROM reviews),
f AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b FROM friend_links
      WHERE src IS NOT NULL AND dst IS NOT NULL),
fp AS (SELECT DISTINCT point_id, features FROM feature_points)
SELECT 'purchases' AS "table", 'n_lines' AS measure, count(*) AS n FROM p
UNION ALL SELECT 'purchases', 'bad_date', count(*) FILTER (WHERE d IS NULL) FROM p
UNION ALL SELECT 'purchases', 'bad_customer', count(*) FILTER (WHERE c IS NULL) FROM p
UNION ALL SELECT 'purchases', 'set_aside', count(*) FILTER (WHERE d IS NULL OR c IS NULL) FROM p
UNION ALL SELECT 'reviews', 'n_lines', count(*) FROM r
UNION ALL SELECT 'reviews', 'null_stars', count(*) FILTER (WHERE stars IS NULL) FROM r
UNION ALL SELECT 'reviews', 'out_of_range_stars',
                 count(*) FILTER (WHERE stars IS NOT NULL AND NOT stars BETWEEN 1 AND 5) FROM r
UNION ALL SELECT 'reviews', 'valid_reviews',
                 count(DISTINCT review_id) FILTER (WHERE stars BETWEEN 1 AND 5) FROM r
UNION ALL SELECT 'friend_links', 'n_lines', count(*) FROM f
UNION ALL SELECT 'friend_links', 'self_links', count(*) FILTER (WHERE a = b) FROM f
UNION ALL SELECT 'friend_links', 'n_edges', (SELECT count(*) FROM (SELECT DISTINCT a, b FROM f WHERE a <> b))
UNION ALL SELECT 'friend_links', 'collapsed_repeats',
                 count(*) - count(*) FILTER (WHERE a = b)
                 - (SELECT count(*) FROM (SELECT DISTINCT a, b FROM f WHERE a <> b)) FROM f
UNION ALL SELECT 'feature_points', 'n_points', count(*) FROM fp
UNION ALL SELECT 'feature_points', 'wrong_width', count(*) FILTER (WHERE len(features) <> 10) FROM fp
"""
