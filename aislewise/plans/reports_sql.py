"""DuckDB queries for the sales, seasonality and promotion reports."""

from aislewise.plans.shared_sql import (
    PROMOTION,
    SEASON,
    YEAR_MONTH,
    build_categorised_sql,
)

ITEM_COUNTS = "SELECT item, count(*) AS n_lines FROM purchase_lines GROUP BY item ORDER BY n_lines DESC"

TOP_ITEMS = f"""
SELECT row_number() OVER (ORDER BY n_lines DESC, item NULLS FIRST) AS rank, * FROM ({ITEM_COUNTS})
QUALIFY rank <= 10"""

CATEGORY_COUNTS = f"SELECT category, count(*) AS n_lines FROM {build_categorised_sql()} GROUP BY ALL ORDER BY n_lines DESC"

MONTHLY_COUNTS = """
SELECT month(purchase_date)::INT AS month, count(item) AS total_transactions
FROM purchase_lines GROUP BY ALL ORDER BY month NULLS FIRST"""

PURCHASES_BY_MONTH = (
    "SELECT * FROM purchase_lines ORDER BY cal_year NULLS FIRST, cal_month NULLS FIRST"
)

ITEM_MONTH_COUNTS = f"""
SELECT {YEAR_MONTH} AS year_month, item, count(*) AS total_sales FROM purchase_lines GROUP BY ALL"""

TOP_ITEM_TREND = f"""
SELECT item, year_month, total_sales FROM ({ITEM_MONTH_COUNTS}) JOIN ({TOP_ITEMS}) USING (item)"""

MONTHLY_SALES_TREND = """
WITH dated AS (
    SELECT *, date_trunc('month', purchase_date)::DATE AS month_start
    FROM purchase_lines WHERE purchase_date IS NOT NULL),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated),
counts AS (
    SELECT month_start, count(purchase_date) AS n_lines,
        count(DISTINCT (member_id, purchase_date)) FILTER (purchase_date IS NOT NULL) AS n_visits,
        count(DISTINCT member_id) AS n_members
    FROM months LEFT JOIN dated USING (month_start) GROUP BY ALL)
SELECT c.*, (c.n_lines - m.n_lines) / nullif(m.n_lines, 0) AS month_change,
    (c.n_lines - y.n_lines) / nullif(y.n_lines, 0) AS year_change
FROM counts c
LEFT JOIN counts m ON m.month_start + INTERVAL 1 MONTH = c.month_start
LEFT JOIN counts y ON y.month_start + INTERVAL 1 YEAR = c.month_start"""

SEASON_ITEM_COUNTS = f"SELECT {SEASON} AS season, item, count(*) AS n_lines FROM purchase_lines GROUP BY ALL"

SEASON_ITEM_LISTS = f"""
WITH cells AS ({SEASON_ITEM_COUNTS}),
names AS (SELECT list_sort(list_distinct(list(item))) AS item_names FROM cells),
seasons AS (
    SELECT season, map_from_entries(list((item, n_lines)) FILTER (item IS NOT NULL)) AS sold,
        coalesce(max(n_lines) FILTER (item IS NULL), 0) AS n_null_item
    FROM cells GROUP BY season)
SELECT season, item_names, [coalesce(sold[name], 0) FOR name IN item_names] AS counts, n_null_item
FROM seasons, names"""

SEASON_SHARE = f"""
SELECT season, n_lines, floor(1000 * n_lines / sum(n_lines) OVER () + 0.5) / 10 AS pct
FROM (SELECT {SEASON} AS season, count(*) AS n_lines FROM purchase_lines GROUP BY ALL)"""

SEASON_CATEGORY_COUNTS = f"""
SELECT {SEASON} AS season, category, count(*) AS n_lines FROM {build_categorised_sql()} GROUP BY ALL"""

SEASON_CATEGORY_TOP_ITEMS = f"""
SELECT season, category, row_number() OVER (PARTITION BY season, category ORDER BY n_lines DESC, item) AS rank,
    item, n_lines, n_lines / sum(n_lines) OVER (PARTITION BY season, category) AS share
FROM {build_categorised_sql(f"({SEASON_ITEM_COUNTS})")} WHERE item IS NOT NULL QUALIFY rank <= 10"""

ITEM_SEASONALITY = f"""
WITH indexed AS (
    SELECT *, list_position(['Winter', 'Spring', 'Summer', 'Autumn'], season) AS place,
        n_lines / sum(n_lines) OVER (PARTITION BY season)
            / (sum(n_lines) OVER (PARTITION BY item) / sum(n_lines) OVER ()) AS season_index
    FROM ({SEASON_ITEM_COUNTS}) WHERE item IS NOT NULL)
SELECT item, max(if(place = 1, n_lines, 0)) AS winter, max(if(place = 2, n_lines, 0)) AS spring,
    max(if(place = 3, n_lines, 0)) AS summer, max(if(place = 4, n_lines, 0)) AS autumn,
    first(season ORDER BY season_index DESC, place) AS peak_season, max(season_index) AS peak_index
FROM indexed GROUP BY item"""

PROMOTION_TOTALS = f"""
SELECT promotion, season, category, count(*) AS n_lines, count(DISTINCT (member_id, purchase_date)) AS n_visits
FROM (SELECT *, {PROMOTION} AS promotion, {SEASON} AS season FROM {build_categorised_sql()})
GROUP BY CUBE (promotion, season, category) HAVING count(*) > 0"""

PROMOTION_UPLIFT = f"""
WITH labelled AS (SELECT *, {PROMOTION} AS promotion FROM {build_categorised_sql()} WHERE purchase_date IS NOT NULL),
days AS (SELECT promotion, count(DISTINCT purchase_date) AS n_days FROM labelled GROUP BY ALL),
rates AS (
    SELECT promotion, category, count(*) AS n_lines, n_days, count(*) / n_days AS lines_per_day
    FROM labelled JOIN days USING (promotion) GROUP BY promotion, category, n_days)
SELECT r.*, r.lines_per_day / plain.lines_per_day AS uplift
FROM rates r LEFT JOIN rates plain ON plain.category = r.category AND plain.promotion = 'No Special Discount'"""
