"""DuckDB queries for the jobs that apply association rules."""

from aislewise.plans.baskets_sql import MEMBER_BASKETS
from aislewise.plans.shared_sql import (
    CARTS,
    ITEM_SET,
    build_member_mining_ctes,
    build_visit_mining_ctes,
)

_RULE_MATCH_CONDITION = (
    "list_has_all(items, antecedent) AND NOT list_contains(items, consequent)"
)

MEMBER_PREDICTIONS = f"""
WITH RECURSIVE {build_member_mining_ctes()}
SELECT member_id, list_sort(list_distinct(list(consequent))) AS predicted_items
FROM ({MEMBER_BASKETS}) LEFT JOIN member_rules ON {_RULE_MATCH_CONDITION} GROUP BY member_id"""

CART_OFFERS = f"""
WITH RECURSIVE {build_visit_mining_ctes()}, {CARTS}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY max(confidence) DESC, consequent) AS rank,
    consequent AS item, max(confidence) AS confidence
FROM carts JOIN visit_rules ON {_RULE_MATCH_CONDITION} GROUP BY request_id, wanted, consequent QUALIFY rank <= wanted"""

BACKTEST = f"""
WITH RECURSIVE known AS (FROM purchase_lines WHERE member_id NOTNULL AND purchase_date NOTNULL AND item NOTNULL),
early AS (FROM known WHERE purchase_date < DATE '2025-07-01'),
later AS (SELECT DISTINCT member_id, item, true AS hit FROM known WHERE purchase_date >= DATE '2025-07-01'),
{build_member_mining_ctes("early")},
baskets AS (SELECT member_id, {ITEM_SET} AS items FROM early GROUP BY member_id),
sellers AS (SELECT item, count(DISTINCT member_id) AS freq FROM early GROUP BY item),
scored AS (
    SELECT 'rules' AS method, member_id, consequent AS item, max(confidence) AS score
    FROM baskets JOIN member_rules ON {_RULE_MATCH_CONDITION} GROUP BY ALL
    UNION ALL
    SELECT 'popular', member_id, item, freq FROM baskets JOIN sellers ON NOT list_contains(items, item)),
picks AS (FROM scored QUALIFY row_number() OVER (PARTITION BY method, member_id ORDER BY score DESC, item) <= 2)
SELECT method, count(DISTINCT member_id) AS n_members, count(item) AS n_recommended, count(hit) AS n_hits,
    n_hits / nullif(n_recommended, 0) AS hit_rate
FROM unnest(['rules', 'popular']) m(method) LEFT JOIN picks USING (method) LEFT JOIN later USING (member_id, item)
GROUP BY method"""
