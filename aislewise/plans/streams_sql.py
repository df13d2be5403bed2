"""DuckDB queries for the expected output of each streaming job after it has processed the entire feed."""

from aislewise.plans.mining_sql import build_visit_rules_sql
from aislewise.plans.shared_sql import (
    ANY_NULL,
    ITEM_SET,
    PROMOTED_COLUMNS,
    PROMOTION,
    YEAR_MONTH,
    build_categorised_sql,
    build_cooccurrence_ctes,
    build_visit_mining_ctes,
)

_ALL_LINES = """(
    SELECT member_id, purchase_date, item, true AS is_old FROM purchase_lines
    UNION ALL SELECT member_id, purchase_date, item, false FROM purchase_feed)"""
_ARRIVAL_DELAY_DAYS = "(arrived_at::DATE - purchase_date)"

WIDENED_PURCHASES = f"""
SELECT *, NULL::VARCHAR AS promotion FROM purchase_lines UNION ALL SELECT {PROMOTED_COLUMNS} FROM purchase_feed"""

FEED_AUDIT = f"""
SELECT file_id, count(*) AS n_lines, count(*) FILTER {ANY_NULL} AS n_with_nulls,
    count(*) FILTER ({_ARRIVAL_DELAY_DAYS} > 0) AS n_late, count(*) FILTER ({_ARRIVAL_DELAY_DAYS} < 0) AS n_future,
    greatest(max({_ARRIVAL_DELAY_DAYS}), 0)::INT AS max_days_late
FROM purchase_feed GROUP BY file_id"""

MERGED_ITEM_MONTH_COUNTS = f"""
SELECT {YEAR_MONTH} AS year_month, item, count(*) AS total_sales FROM {_ALL_LINES} GROUP BY ALL"""

DAILY_PROMOTION_COUNTS = f"""
SELECT purchase_date, category, {PROMOTION} AS promotion, count(*) AS n_lines
FROM {build_categorised_sql("purchase_feed")} GROUP BY ALL"""

TRENDING_ITEMS = """
WITH counts AS (
    SELECT date_trunc('week', purchase_date)::DATE - days AS period_start, item, count(*) AS n_lines
    FROM purchase_feed, unnest([0, 7, 14, 21]) back(days) WHERE purchase_date NOTNULL AND item NOTNULL GROUP BY ALL)
SELECT period_start, row_number() OVER (PARTITION BY period_start ORDER BY n_lines DESC, item) AS rank, item, n_lines
FROM counts QUALIFY rank <= 10"""

ON_TIME_VISIT_BASKETS = f"""
SELECT member_id, purchase_date, {ITEM_SET} AS items, count(*) AS n_lines
FROM purchase_feed WHERE {_ARRIVAL_DELAY_DAYS} BETWEEN 0 AND 7 GROUP BY ALL"""

MERGED_MEMBER_BASKETS = f"""
SELECT member_id, {ITEM_SET} AS items, count(DISTINCT item) - count(DISTINCT item) FILTER (is_old) AS n_new_items
FROM {_ALL_LINES} GROUP BY member_id"""

FEED_PAIR_COUNTS = f"""
WITH {build_cooccurrence_ctes("purchase_feed")} SELECT a AS item_a, b AS item_b, n AS n_visits FROM shared WHERE a < b"""

OFFERED_LINES = f"""
WITH RECURSIVE {build_visit_mining_ctes()},
offers AS (
    SELECT antecedent[1] AS item, first(consequent ORDER BY confidence DESC, consequent) AS offer_item,
        max(confidence) AS confidence
    FROM visit_rules WHERE len(antecedent) = 1 GROUP BY ALL)
SELECT file_id, member_id, purchase_date, item, offer_item, confidence
FROM purchase_feed LEFT JOIN offers USING (item)"""

REFRESHED_RULES = build_visit_rules_sql(_ALL_LINES)
