"""DuckDB fragments from which the jobs' SQL statements are put together.

The statements restate labels and thresholds instead of importing them, so a change to either side is noticed.
"""

VISIT_KEYS = "member_id, purchase_date"

SEASON = """CASE WHEN month(purchase_date) IN (12, 1, 2) THEN 'Winter'
    WHEN month(purchase_date) BETWEEN 3 AND 5 THEN 'Spring'
    WHEN month(purchase_date) BETWEEN 6 AND 8 THEN 'Summer' ELSE 'Autumn' END"""

YEAR_MONTH = "coalesce(year(purchase_date) || '-' || month(purchase_date), '')"

CALENDAR_PARTS = """year(purchase_date)::INT AS cal_year, month(purchase_date)::INT AS cal_month,
    day(purchase_date)::INT AS cal_day, (dayofweek(purchase_date) + 1)::INT AS day_of_week"""

PROMOTION = """CASE WHEN day(purchase_date) = 1 THEN '1st Day Special: 5% Off'
    WHEN monthname(purchase_date) = 'December' THEN '15% Christmas Discount'
    WHEN monthname(purchase_date) = 'November' THEN 'Black Friday Deal: 30% Off'
    WHEN dayname(purchase_date) IN ('Friday', 'Saturday') THEN 'Weekend Discount: 20%'
    WHEN dayname(purchase_date) = 'Monday' THEN 'Tuesday Special: 5% Off' ELSE 'No Special Discount' END"""

PROMOTED_COLUMNS = (
    f"member_id, purchase_date, item, {CALENDAR_PARTS}, {PROMOTION} AS promotion"
)

ANY_NULL = """(member_id IS NULL OR purchase_date IS NULL OR item IS NULL OR cal_year IS NULL
    OR cal_month IS NULL OR cal_day IS NULL OR day_of_week IS NULL)"""

ITEM_SET = "list_sort(list_distinct(list(item)))"

CARTS = """carts AS (
    SELECT DISTINCT request_id, coalesce(top_n, 2) AS wanted, list_distinct(purchased_items) AS items
    FROM cart_requests)"""


def build_categorised_sql(source: str = "purchase_lines") -> str:
    """A subquery: the rows of ``source`` with their ``category``."""
    return f"""(SELECT l.*, coalesce((
        SELECT arg_min(r.category, r.rule_order) FROM category_rules r WHERE list_contains(r.item_names, l.item)
    ), 'Other') AS category FROM {source} l)"""


def build_mining_ctes(
    name: str, source: str, keys: str, support: float, confidence: float
) -> str:
    """Tables for ``WITH RECURSIVE``: ``<name>_total(n)``, ``<name>_sets(items, freq)`` and ``<name>_rules``."""
    enough = f"(SELECT ceil({support}::DOUBLE * n) FROM {name}_total)"
    return f"""
{name}_lines AS MATERIALIZED (SELECT DISTINCT dense_rank() OVER (ORDER BY {keys}) AS basket, item FROM {source}),
{name}_total AS (SELECT count(DISTINCT basket) AS n FROM {name}_lines),
{name}_held AS MATERIALIZED (
    SELECT * FROM {name}_lines WHERE item IS NOT NULL QUALIFY count(*) OVER (PARTITION BY item) >= {enough}),
{name}_grown(basket, items) AS (
    SELECT basket, [item] FROM {name}_held
    UNION ALL
    SELECT g.basket, list_append(g.items, h.item)
    FROM {name}_grown g JOIN {name}_held h ON h.basket = g.basket AND h.item > g.items[-1]
    QUALIFY count(*) OVER (PARTITION BY g.items, h.item) >= {enough}),
{name}_sets AS MATERIALIZED (SELECT items, count(*) AS freq FROM {name}_grown GROUP BY items),
{name}_rules AS MATERIALIZED (
    SELECT x.items AS antecedent, s.y AS consequent, s.freq / x.freq AS confidence,
        s.freq / x.freq / (y.freq / (FROM {name}_total)) AS lift, s.freq / (FROM {name}_total) AS support
    FROM (SELECT *, unnest(items) AS y FROM {name}_sets) s
    JOIN {name}_sets x ON x.items = list_filter(s.items, lambda v: v <> s.y)
    JOIN {name}_sets y ON y.items = [s.y]
    WHERE s.freq / x.freq >= {confidence}::DOUBLE)"""


def build_visit_mining_ctes(source: str = "purchase_lines", name: str = "visit") -> str:
    """``mining`` under the visit model."""
    return build_mining_ctes(name, source, VISIT_KEYS, 0.003, 0.05)


def build_member_mining_ctes(source: str = "purchase_lines") -> str:
    """``mining`` under the member model."""
    return build_mining_ctes("member", source, "member_id", 0.01, 0.3)


def build_cooccurrence_ctes(source: str = "purchase_lines") -> str:
    """Tables ``held(visit, item)`` and ``shared(a, b, n)``, the visits of every ordered pair, ``a = b`` too."""
    return f"""
held AS MATERIALIZED (SELECT DISTINCT dense_rank() OVER (ORDER BY {VISIT_KEYS}) AS visit, item FROM {source}),
shared AS MATERIALIZED (
    SELECT x.item AS a, y.item AS b, count(*) AS n FROM held x JOIN held y USING (visit)
    WHERE x.item IS NOT NULL AND y.item IS NOT NULL GROUP BY ALL)"""
