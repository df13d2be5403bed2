"""DuckDB reference queries for the store layout jobs."""

from aislewise.plans.shared_sql import build_member_mining_ctes, build_cooccurrence_ctes

_PRIORITY_CTES = f"""
WITH RECURSIVE {build_member_mining_ctes()},
high AS (SELECT row_number() OVER (ORDER BY freq DESC, items) AS rank, * FROM member_sets QUALIFY rank <= 10),
low AS (SELECT row_number() OVER (ORDER BY freq, items) AS rank, * FROM member_sets QUALIFY rank <= 10)"""

_FREQUENT_PAIR_CTES = f"""
{build_cooccurrence_ctes()},
frequent AS (FROM shared WHERE n >= (SELECT ceil(0.003::DOUBLE * max(visit)) FROM held))"""

PRIORITY_ITEMSETS = f"{_PRIORITY_CTES} SELECT 'high' AS priority, * FROM high UNION ALL SELECT 'low', * FROM low"

PRIORITY_PLACEMENT = f"""{_PRIORITY_CTES}
SELECT rank, high.items AS high_items, low.items AS low_items FROM high JOIN low USING (rank)"""

LAYOUT_SUGGESTIONS = f"""{_PRIORITY_CTES}
SELECT 'Near Each Other' AS section, a.rank, a.items, b.items AS next_items
FROM high a JOIN high b ON b.rank = a.rank + 1
UNION ALL SELECT 'Central Placement', rank, items, NULL FROM high WHERE rank <= 5
UNION ALL SELECT 'Near Checkouts', rank, items, NULL FROM high WHERE rank > 5
UNION ALL SELECT 'Low Priority Corners', rank, items, NULL FROM low"""

SECTION_ITEMS = (
    "SELECT layout_id, section_name, unnest(item_names) AS item FROM store_sections"
)

SECTION_DEMAND = f"""
WITH placed AS ({SECTION_ITEMS} UNION SELECT layout_id, section_name, NULL FROM store_sections)
SELECT layout_id, section_name, count(item) AS n_items, count(item) FILTER (n IS NULL) AS n_unsold,
    coalesce(sum(n), 0)::BIGINT AS n_lines
FROM placed LEFT JOIN (SELECT item, count(*) AS n FROM purchase_lines GROUP BY item) USING (item) GROUP BY ALL"""

PAIR_COVERAGE = f"""
WITH {_FREQUENT_PAIR_CTES}, placed AS (SELECT DISTINCT * FROM ({SECTION_ITEMS})),
found AS (
    SELECT x.layout_id, a, b, n, bool_or(x.section_name IS NOT DISTINCT FROM y.section_name) AS together
    FROM frequent JOIN placed x ON x.item = a JOIN placed y ON y.item = b AND y.layout_id = x.layout_id
    WHERE a < b GROUP BY ALL)
SELECT layout_id, count(n) AS n_pairs_placed, count(*) FILTER (together) AS n_pairs_together,
    coalesce(sum(n) FILTER (together), 0) / (SELECT sum(n) FROM frequent WHERE a < b) AS coverage
FROM (SELECT DISTINCT layout_id FROM store_sections) LEFT JOIN found USING (layout_id) GROUP BY layout_id"""

AFFINITY_GROUPS = f"""
WITH RECURSIVE {_FREQUENT_PAIR_CTES},
links AS (
    SELECT s.a, s.b FROM frequent s JOIN shared x ON x.a = s.a AND x.b = s.a JOIN shared y ON y.a = s.b AND y.b = s.b
    WHERE s.a <> s.b AND s.n::HUGEINT * (SELECT max(visit) FROM held) > x.n::HUGEINT * y.n),
reached(item, other) AS (SELECT a, a FROM links UNION SELECT item, b FROM reached JOIN links ON a = other)
SELECT item, min(other) AS group_item, count(*) AS group_size, (SELECT count(*) FROM links WHERE a = item) AS n_links
FROM reached GROUP BY item"""
