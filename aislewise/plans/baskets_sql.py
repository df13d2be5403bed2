"""DuckDB reference queries for the basket and item-pair jobs."""

from aislewise.plans.shared_sql import ITEM_SET, build_cooccurrence_ctes

VISIT_BASKETS = f"SELECT member_id, purchase_date, {ITEM_SET} AS items FROM purchase_lines GROUP BY ALL"

MEMBER_BASKETS = (
    f"SELECT member_id, {ITEM_SET} AS items FROM purchase_lines GROUP BY ALL"
)

MEMBER_HISTORIES = """
SELECT member_id, coalesce(list(item ORDER BY item) FILTER (n > 0), []) AS items,
    coalesce(list(n ORDER BY item) FILTER (n > 0), []) AS counts, sum(n)::BIGINT AS n_lines
FROM (SELECT member_id, item, count(item) AS n FROM purchase_lines GROUP BY ALL) GROUP BY member_id"""

TOP_BASKET_ITEMS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, item) AS rank, item, count(*) AS n_baskets
FROM (SELECT unnest(items) AS item FROM ({VISIT_BASKETS})) GROUP BY item QUALIFY rank <= 20"""

ITEM_PAIR_COUNTS = """
WITH units AS (SELECT member_id, item, count(*) AS n FROM purchase_lines GROUP BY ALL)
SELECT a.item AS item_a, b.item AS item_b, a.item || ',' || b.item AS item_pair,
    sum(if(a.item = b.item, a.n * (a.n - 1) // 2, a.n * b.n))::BIGINT AS n_pairs
FROM units a JOIN units b ON a.member_id IS NOT DISTINCT FROM b.member_id AND a.item <= b.item
GROUP BY a.item, b.item HAVING n_pairs > 0"""

TOP_ITEM_PAIRS = f"""
SELECT row_number() OVER (ORDER BY n_pairs DESC, item_pair, item_a) AS rank, * FROM ({ITEM_PAIR_COUNTS})
QUALIFY rank <= 10"""

SHARED_CARDS = """
SELECT member_id, n_lines, n_lines / sum(n_lines) OVER () AS line_share,
    n_lines * (n_lines - 1) / sum(n_lines * (n_lines - 1)) OVER () AS pair_share
FROM (SELECT member_id, count(*) AS n_lines FROM purchase_lines WHERE member_id NOTNULL AND item NOTNULL GROUP BY ALL)
QUALIFY n_lines > 20 * median(n_lines) OVER ()"""

REPURCHASE_INTERVALS = """
WITH gaps AS (
    SELECT *, purchase_date - lag(purchase_date) OVER (PARTITION BY member_id, item ORDER BY purchase_date) AS gap
    FROM (SELECT DISTINCT member_id, purchase_date, item FROM purchase_lines) WHERE COLUMNS(*) IS NOT NULL),
members AS (SELECT item, count(*) AS n, sum(gap) / n AS days FROM gaps WHERE gap NOTNULL GROUP BY member_id, item)
SELECT item, count(*) AS n_members, sum(n)::BIGINT AS n_repurchases, median(days) AS median_days
FROM members GROUP BY item"""

ITEM_COMPANIONS = f"""
WITH {build_cooccurrence_ctes()}
SELECT s.a AS item, row_number() OVER (PARTITION BY s.a ORDER BY s.n DESC, s.b) AS rank, s.b AS companion,
    s.n AS n_visits, s.n / x.n AS confidence, s.n / x.n / (y.n / (SELECT max(visit) FROM held)) AS lift
FROM shared s JOIN shared x ON x.a = s.a AND x.b = s.a JOIN shared y ON y.a = s.b AND y.b = s.b
WHERE s.a <> s.b QUALIFY rank <= 10"""

COHORT_RETENTION = """
WITH active AS (
    SELECT DISTINCT member_id, date_trunc('month', purchase_date)::DATE AS month FROM purchase_lines
    WHERE member_id NOTNULL AND purchase_date NOTNULL),
joined AS (SELECT *, min(month) OVER (PARTITION BY member_id) AS cohort_month FROM active),
grid AS (
    SELECT cohort_month, count(DISTINCT member_id) AS cohort_size,
        unnest(generate_series(cohort_month, (SELECT max(month) FROM active), INTERVAL 1 MONTH))::DATE AS month
    FROM joined GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
    count(member_id) AS n_active, count(member_id) / cohort_size AS retention
FROM grid LEFT JOIN joined USING (cohort_month, month) GROUP BY cohort_month, month, cohort_size"""
