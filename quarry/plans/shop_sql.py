"""Reference SQL (DuckDB dialect) for the shop-line jobs.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns. Tests run them in DuckDB
and compare with the Spark result.
"""

# Typed shop lines: date parsed, customer number without leading zeros.
_LINES = """
lines AS (
  SELECT CAST(try_strptime(trim(txn_date), '%m/%d/%Y') AS DATE) AS txn_date,
         CASE WHEN regexp_full_match(trim(customer_id), '[0-9]+')
              THEN coalesce(nullif(ltrim(trim(customer_id), '0'), ''), '0') END AS customer_id,
         product_id, trim(subclass) AS subclass
  FROM purchases),
good AS (SELECT * FROM lines WHERE txn_date IS NOT NULL AND customer_id IS NOT NULL)
"""

_BASKETS = _LINES + """,
baskets AS (
  SELECT txn_date, customer_id, list_sort(list_distinct(list(product_id))) AS items,
         count(*) AS n_lines
  FROM good GROUP BY txn_date, customer_id),
kept AS (SELECT * FROM baskets WHERE n_lines > 5),
thr AS (SELECT greatest(8, CAST(ceil(count(*) / 100.0) AS BIGINT)) AS s FROM kept)
"""

LOAD_PURCHASES = "WITH " + _LINES + "SELECT txn_date, customer_id, product_id FROM good"

BUILD_BASKETS = "WITH " + _BASKETS + "SELECT * FROM baskets"

LARGE_BASKETS = "WITH " + _BASKETS + "SELECT * FROM kept"

FREQUENT_PRODUCTS = "WITH " + _BASKETS + """
SELECT item AS product_id, count(*) AS support
FROM kept, unnest(items) AS t(item)
GROUP BY item HAVING count(*) >= (SELECT s FROM thr)
"""

# Level-wise enumeration in prefix order: a frequent set grows by an item
# larger than its last one, counted over the baskets that contain it.
_ALL_FREQUENT = """,
fi(items, support) AS (
  SELECT [item], count(*) FROM kept, unnest(items) AS t(item)
  GROUP BY item HAVING count(*) >= (SELECT s FROM thr)
  UNION ALL
  SELECT list_append(f.items, t.item), count(*)
  FROM fi f JOIN kept b ON list_has_all(b.items, f.items), unnest(b.items) AS t(item)
  WHERE t.item > f.items[-1]
  GROUP BY f.items, t.item HAVING count(*) >= (SELECT s FROM thr))
"""

BASKET_ITEMSETS = ("WITH RECURSIVE " + _BASKETS + _ALL_FREQUENT
                   + "SELECT items, CAST(len(items) AS INTEGER) AS size, support FROM fi")

_PAIRS = """,
pairs AS (
  SELECT [a.item, b.item] AS items FROM
    (SELECT items FROM kept) k, unnest(k.items) AS a(item), unnest(k.items) AS b(item)
  WHERE a.item < b.item
  GROUP BY a.item, b.item HAVING count(*) >= (SELECT s FROM thr)),
triples AS (
  SELECT DISTINCT list_sort(list_distinct(p.items || q.items)) AS items
  FROM pairs p JOIN pairs q ON p.items < q.items
  WHERE len(list_distinct(p.items || q.items)) = 3)
"""

EXTEND_ITEMSETS = "WITH " + _BASKETS + _PAIRS + "SELECT items FROM triples"

ITEMSET_SUPPORT = "WITH " + _BASKETS + _PAIRS + """
SELECT t.items, count(*) AS support
FROM triples t JOIN kept k ON list_has_all(k.items, t.items)
GROUP BY t.items
"""

ITEMSETS_BY_SIZE = "WITH RECURSIVE " + _BASKETS + _ALL_FREQUENT + """
SELECT CAST(len(items) AS INTEGER) AS size,
       row_number() OVER (PARTITION BY len(items) ORDER BY items) AS position, items
FROM fi
"""

SON_CANDIDATES = "WITH RECURSIVE " + _BASKETS + """,
sk AS (SELECT *, CAST(right(customer_id, 2) AS INTEGER) % 4 AS shard FROM kept),
local_thr AS (SELECT CAST(ceil((SELECT s FROM thr) / 4.0) AS BIGINT) AS s),
fs(shard, items) AS (
  SELECT shard, [item] FROM sk, unnest(items) AS t(item)
  GROUP BY shard, item HAVING count(*) >= (SELECT s FROM local_thr)
  UNION ALL
  SELECT f.shard, list_append(f.items, t.item)
  FROM fs f JOIN sk b ON b.shard = f.shard AND list_has_all(b.items, f.items),
       unnest(b.items) AS t(item)
  WHERE t.item > f.items[-1]
  GROUP BY f.shard, f.items, t.item HAVING count(*) >= (SELECT s FROM local_thr))
SELECT DISTINCT items, CAST(len(items) AS INTEGER) AS size FROM fs
"""

MONTHLY_ITEMSETS = "WITH RECURSIVE " + _BASKETS + """,
mk AS (SELECT *, strftime(txn_date, '%Y-%m') AS month FROM kept),
mthr AS (SELECT month, greatest(8, CAST(ceil(count(*) / 100.0) AS BIGINT)) AS s
         FROM mk GROUP BY month),
fm(month, items, support) AS (
  SELECT mk.month, [item], count(*) FROM mk, unnest(items) AS t(item)
  GROUP BY mk.month, item
  HAVING count(*) >= (SELECT s FROM mthr WHERE mthr.month = mk.month)
  UNION ALL
  SELECT f.month, list_append(f.items, t.item), count(*)
  FROM fm f JOIN mk b ON b.month = f.month AND list_has_all(b.items, f.items),
       unnest(b.items) AS t(item)
  WHERE t.item > f.items[-1]
  GROUP BY f.month, f.items, t.item
  HAVING count(*) >= (SELECT s FROM mthr WHERE mthr.month = f.month))
SELECT month, items, CAST(len(items) AS INTEGER) AS size, support FROM fm
"""

SUBCLASS_ITEMSETS = "WITH RECURSIVE " + _LINES + """,
baskets AS (
  SELECT txn_date, customer_id, list_sort(list_distinct(list(subclass))) AS items,
         count(*) AS n_lines
  FROM good GROUP BY txn_date, customer_id),
kept AS (SELECT * FROM baskets WHERE n_lines > 5),
thr AS (SELECT greatest(8, CAST(ceil(count(*) / 100.0) AS BIGINT)) AS s FROM kept)
""" + _ALL_FREQUENT + "SELECT items, CAST(len(items) AS INTEGER) AS size, support FROM fi"

CO_REVIEWED_BUSINESSES = """WITH RECURSIVE
kept AS (
  SELECT user_id, list_sort(list_distinct(list(business_id))) AS items
  FROM reviews GROUP BY user_id HAVING count(DISTINCT business_id) >= 3),
thr AS (SELECT greatest(8, CAST(ceil(count(*) / 100.0) AS BIGINT)) AS s FROM kept)
""" + _ALL_FREQUENT + "SELECT items, CAST(len(items) AS INTEGER) AS size, support FROM fi"

_RULES = """,
sets AS (SELECT items, support FROM fi),
rules AS (
  SELECT list_filter(s.items, lambda x: x <> t.c) AS antecedent, t.c AS consequent, s.support
  FROM sets s, unnest(s.items) AS t(c) WHERE len(s.items) > 1),
kept_rules AS (
  SELECT r.antecedent, r.consequent, r.support, r.support / a.support AS confidence,
         r.support / a.support * (SELECT count(*) FROM kept) / o.support AS lift
  FROM rules r JOIN sets a ON a.items = r.antecedent JOIN sets o ON o.items = [r.consequent]
  WHERE 2 * r.support >= a.support)
"""

PRODUCT_ASSOCIATION_RULES = "WITH RECURSIVE " + _BASKETS + _ALL_FREQUENT + _RULES + """
SELECT antecedent, consequent, support, confidence, lift FROM kept_rules
"""

CUSTOMER_PRODUCT_SUGGESTIONS = "WITH RECURSIVE " + _BASKETS + _ALL_FREQUENT + _RULES + """,
histories AS (
  SELECT regexp_replace(trim(customer_id), '^0+([0-9])', '\\1') AS customer_id, list_distinct(list(product_id)) AS products
  FROM purchases WHERE regexp_full_match(trim(customer_id), '[0-9]+') AND product_id IS NOT NULL GROUP BY 1),
found AS (
  SELECT h.customer_id, r.consequent AS product_id, max(r.confidence) AS confidence
  FROM histories h JOIN kept_rules r ON list_has_all(h.products, r.antecedent)
  WHERE NOT list_contains(h.products, r.consequent) GROUP BY ALL)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, product_id) AS INTEGER) AS rank,
       product_id, confidence
FROM found QUALIFY rank <= 5
"""

PRODUCT_SEQUENCES = "WITH RECURSIVE " + _LINES + """,
v AS (SELECT DISTINCT customer_id, txn_date, product_id FROM good),
thr AS (SELECT greatest(8, CAST(ceil(count(DISTINCT customer_id) / 5.0) AS BIGINT)) AS s FROM v),
-- For each customer the earliest day on which a sequence can end.
q(products, customer_id, ended) AS (
  SELECT [product_id], customer_id, min(txn_date) FROM v
  WHERE product_id IN (SELECT product_id FROM v GROUP BY 1 HAVING count(DISTINCT customer_id) >= (SELECT s FROM thr))
  GROUP BY product_id, customer_id
  UNION ALL
  SELECT products, customer_id, ended FROM (
    SELECT list_append(q.products, v.product_id) AS products, q.customer_id, min(v.txn_date) AS ended
    FROM q JOIN v ON v.customer_id = q.customer_id AND v.txn_date > q.ended
    GROUP BY q.products, v.product_id, q.customer_id)
  QUALIFY count(*) OVER (PARTITION BY products) >= (SELECT s FROM thr))
SELECT products, CAST(len(products) AS INTEGER) AS length, count(*) AS support
FROM q WHERE len(products) > 1 GROUP BY products
"""
