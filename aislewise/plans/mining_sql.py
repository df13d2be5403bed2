"""DuckDB queries for the itemset, rule and sequence mining jobs."""

from aislewise.plans.baskets_sql import VISIT_BASKETS
from aislewise.plans.shared_sql import (
    SEASON,
    build_categorised_sql,
    build_member_mining_ctes,
    build_visit_mining_ctes,
)

_SEASONS = ("Winter", "Spring", "Summer", "Autumn")
_CATEGORY_LINES = f"""(
    SELECT member_id, purchase_date, if(c.item IS NULL, NULL, category) AS item FROM {build_categorised_sql()} c)"""
_ORDER_LINES = """(
    SELECT o_custkey AS member_id, o_orderdate::DATE AS purchase_date, p_name AS item
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey)"""


def build_visit_rules_sql(source: str) -> str:
    """Build a query that mines visit rules from a table or subquery of purchase lines."""
    return f"WITH RECURSIVE {build_visit_mining_ctes(source)} SELECT * FROM visit_rules"


def _build_season_rules_sql(season: str) -> str:
    lines_subquery = f"(FROM purchase_lines WHERE {SEASON} = '{season}')"
    return (
        f"SELECT '{season}' AS season, * FROM ({build_visit_rules_sql(lines_subquery)})"
    )


VISIT_RULES = build_visit_rules_sql("purchase_lines")

CATEGORY_RULES = build_visit_rules_sql(_CATEGORY_LINES)

ORDER_RULES = build_visit_rules_sql(_ORDER_LINES)

SEASONAL_RULES = " UNION ALL ".join(map(_build_season_rules_sql, _SEASONS))

SIGNIFICANT_RULES = f"""
WITH RECURSIVE {build_visit_mining_ctes()},
outcomes AS (
    SELECT antecedent, consequent, confidence, x, list_contains(items, x) AS met,
        list_contains(items, consequent)::INT AS hit
    FROM (SELECT *, unnest(antecedent) AS x FROM visit_rules)
    JOIN ({VISIT_BASKETS}) ON list_has_all(list_append(items, x), antecedent)),
tests AS (
    SELECT antecedent, consequent, confidence, (avg(hit) FILTER (met) - avg(hit) FILTER (NOT met))
        / nullif(sqrt(var_pop(hit) * (1 / count_if(met) + 1 / nullif(count_if(NOT met), 0))), 0) AS z
    FROM outcomes GROUP BY antecedent, consequent, confidence, x)
SELECT antecedent, consequent, confidence, min(coalesce(z, 0)) AS z_score FROM tests GROUP BY ALL HAVING z_score >= 4"""

VISIT_ITEMSETS = f"WITH RECURSIVE {build_visit_mining_ctes()} SELECT * FROM visit_sets"

MEMBER_ITEMSETS = (
    f"WITH RECURSIVE {build_member_mining_ctes()} SELECT * FROM member_sets"
)

MAXIMAL_ITEMSETS = f"""
WITH RECURSIVE {build_member_mining_ctes()}
SELECT * FROM member_sets s
WHERE NOT EXISTS (FROM member_sets t WHERE len(t.items) > len(s.items) AND list_has_all(t.items, s.items))"""

RULE_RECOMMENDATIONS = f"""
WITH RECURSIVE {build_member_mining_ctes()}
SELECT antecedent AS item_bought, consequent AS recommended_item FROM member_rules"""

RULE_SUMMARY = f"""
WITH RECURSIVE {build_visit_mining_ctes()}, {build_member_mining_ctes()}
SELECT 'visit' AS model, (FROM visit_total) AS n_baskets, count(*) AS n_rules, count(*) > 0 AS has_rules
FROM visit_rules
UNION ALL
SELECT 'member', (FROM member_total), count(*), count(*) > 0 FROM member_rules"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE {build_visit_mining_ctes()}
SELECT min_support, min_confidence,
    (SELECT count(*) FROM visit_sets WHERE freq >= ceil(min_support * n)) AS n_itemsets,
    (SELECT count(*) FROM visit_rules
        WHERE round(support * n) >= ceil(min_support * n) AND confidence >= min_confidence) AS n_rules
FROM unnest([0.003, 0.005, 0.01, 0.02]::DOUBLE[]) s(min_support),
    unnest([0.05, 0.1, 0.3, 0.5]::DOUBLE[]) c(min_confidence), visit_total"""

MONTHLY_RULE_STRENGTH = f"""
WITH RECURSIVE {build_visit_mining_ctes()},
visits AS (
    SELECT items, date_trunc('month', purchase_date)::DATE AS month_start,
        count(*) OVER (PARTITION BY month_start) AS n_visits
    FROM ({VISIT_BASKETS}) WHERE purchase_date IS NOT NULL)
SELECT antecedent, consequent, month_start, n_visits, count(*) AS n_antecedent,
    count(*) FILTER (list_contains(items, consequent)) AS n_both, n_both / n_antecedent AS month_confidence
FROM visit_rules JOIN (SELECT *, unnest(items) AS item FROM visits) ON item = antecedent[1]
WHERE list_has_all(items, antecedent) GROUP BY antecedent, consequent, month_start, n_visits"""

RULE_DRIFT = f"""
SELECT antecedent, consequent,
    CASE WHEN b.lift IS NULL THEN 'new' WHEN a.lift IS NULL THEN 'lost' ELSE 'kept' END AS status,
    b.confidence AS confidence_before, a.confidence AS confidence_after, b.lift AS lift_before, a.lift AS lift_after
FROM ({VISIT_RULES}) b FULL JOIN ({build_visit_rules_sql("purchase_feed")}) a USING (antecedent, consequent)"""

PURCHASE_SEQUENCES = """
WITH RECURSIVE known AS MATERIALIZED (
    SELECT DISTINCT member_id, purchase_date, item FROM purchase_lines
    WHERE member_id IS NOT NULL AND purchase_date IS NOT NULL AND item IS NOT NULL),
total AS (SELECT count(DISTINCT member_id) AS n FROM known),
followed(member_id, items, reached) AS (
    SELECT DISTINCT member_id, []::VARCHAR[], '-infinity'::DATE FROM known
    UNION ALL
    SELECT f.member_id, list_append(f.items, k.item), min(k.purchase_date)
    FROM followed f JOIN known k ON k.member_id = f.member_id AND k.purchase_date > f.reached
    GROUP BY f.member_id, f.items, k.item
    QUALIFY count(*) OVER (PARTITION BY f.items, k.item) >= (SELECT ceil(0.01::DOUBLE * n) FROM total))
SELECT items, count(*) AS n_members, count(*) / (FROM total) AS support
FROM followed WHERE len(items) > 1 GROUP BY items"""
