"""DuckDB queries for the data quality and enrichment jobs."""

from aislewise.plans.shared_sql import (
    ANY_NULL,
    CALENDAR_PARTS,
    PROMOTED_COLUMNS,
    SEASON,
    YEAR_MONTH,
    build_categorised_sql,
)

# The ``fields`` CTE has one row per raw line and field, with the field's text and its parsed integer and date values.
CSV_FIELDS = r"""
texts AS (
    SELECT file_id, line_no, field_no,
        regexp_extract_all(line_text || ',', '((?:"[^"]*")+|[^,]*),', 1)[field_no] AS raw,
        nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '') AS text
    FROM purchase_csv, range(1, 8) AS positions(field_no) WHERE trim(line_text) <> ''),
fields AS (
    SELECT *, if(regexp_full_match(text, '[+-]?[0-9]+'), try_cast(text AS BIGINT), NULL) AS number,
        if(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001',
            try_cast(text AS DATE), NULL) AS day,
        coalesce(regexp_full_match(text, '[+-]?[0-9]+\.[0-9]+'), false) AS is_decimal
    FROM texts)"""

INFERRED_SCHEMA = f"""
WITH {CSV_FIELDS},
tallies AS (
    SELECT field_no, count(text) AS n_values, count(line_no) - count(text) AS n_empty, count(number) AS n_integer,
        count(try_cast(number AS INT)) AS n_small, count(*) FILTER (is_decimal) AS n_decimal, count(day) AS n_date
    FROM range(1, 8) AS positions(field_no) LEFT JOIN (FROM fields WHERE line_no <> 1) USING (field_no) GROUP BY ALL)
SELECT field_no::INT AS field_no,
    (SELECT first(text ORDER BY file_id) FROM fields f WHERE line_no = 1 AND f.field_no = t.field_no) AS column_name,
    CASE n_values WHEN 0 THEN 'string' WHEN n_small THEN 'int' WHEN n_integer THEN 'bigint'
        WHEN n_integer + n_decimal THEN 'double' WHEN n_date THEN 'date' ELSE 'string' END AS inferred_type,
    n_empty, n_integer, n_decimal, n_date, n_values - n_integer - n_decimal - n_date AS n_text
FROM tallies t"""

PARSED_DATES = f"""
WITH {CSV_FIELDS}
SELECT file_id, line_no, text AS date_text, day AS purchase_date, text IS NOT NULL AND day IS NULL AS is_bad
FROM fields WHERE line_no <> 1 AND field_no = 2"""

ROWS_WITH_NULLS = f"SELECT * FROM purchase_lines WHERE {ANY_NULL}"

QUALITY_PROFILE = f"""
UNPIVOT (
    SELECT count(*) AS all_rows, count(*) FILTER {ANY_NULL} AS any_null,
        count(*) - count(COLUMNS('(.*)')) AS 'null_\\1',
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_lines)) AS surplus_copies,
        count(*) FILTER (cal_year <> year(purchase_date)) AS wrong_cal_year,
        count(*) FILTER (cal_month <> month(purchase_date)) AS wrong_cal_month,
        count(*) FILTER (cal_day <> day(purchase_date)) AS wrong_cal_day,
        count(*) FILTER (day_of_week <> dayofweek(purchase_date) + 1) AS wrong_day_of_week
    FROM purchase_lines
) ON COLUMNS(*) INTO NAME check_name VALUE n_rows"""

RESENT_FILES = """
SELECT file_id, first(file_id) OVER (PARTITION BY content ORDER BY arrival, file_id) AS first_file_id, n_lines
FROM (
    SELECT file_id, min(arrived_at) AS arrival, count(*) AS n_lines,
        list_sort(list((member_id, purchase_date, item, cal_year, cal_month, cal_day, day_of_week))) AS content
    FROM purchase_feed GROUP BY file_id)
QUALIFY file_id <> first_file_id"""

CATEGORIZED_PURCHASES = f"SELECT * FROM {build_categorised_sql()}"

UNCATEGORIZED_ITEMS = r"""
WITH listed AS (SELECT rule_order, category, unnest(item_names) AS name FROM category_rules),
sold AS (SELECT item, count(*) AS n_lines FROM purchase_lines WHERE item IS NOT NULL GROUP BY item)
SELECT item, n_lines, (
    SELECT arg_min(category, rule_order) FROM listed
    WHERE trim(regexp_replace(lower(name), '[\s\v]+', ' ', 'g'), ' ')
        = trim(regexp_replace(lower(item), '[\s\v]+', ' ', 'g'), ' ')) AS suggested_category
FROM sold ANTI JOIN listed ON item = name"""

PURCHASE_CALENDAR = f"""
SELECT member_id, purchase_date, item, {CALENDAR_PARTS}, {YEAR_MONTH} AS year_month, {SEASON} AS season
FROM purchase_lines"""

PROMOTED_HISTORY = f"SELECT {PROMOTED_COLUMNS} FROM purchase_lines"

CUSTOM_PROMOTION_LABELS = """
WITH matched AS (
    SELECT member_id, purchase_date, item, (
        SELECT min(rule_order) FROM promotion_rules
        WHERE purchase_date IS NOT NULL AND (on_day IS NULL OR on_day = day(purchase_date))
            AND (on_month IS NULL OR on_month = month(purchase_date))
            AND (on_weekdays IS NULL OR list_contains(on_weekdays, dayofweek(purchase_date) + 1))) AS rule_order
    FROM purchase_lines)
SELECT matched.*, coalesce(promotion, 'No Special Discount') AS promotion
FROM matched LEFT JOIN promotion_rules USING (rule_order)"""

IMPORTED_EXPORTS = r"""
WITH lines AS (
    SELECT *, [nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '')
        FOR raw IN regexp_extract_all(line_text || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS fields
    FROM purchase_csv),
headers AS (SELECT file_id, [lower(title) FOR title IN fields] AS titles FROM lines WHERE line_no = 1),
located AS (
    SELECT file_id, line_no, list_has_all(titles, ['member_number', 'date', 'itemdescription']) AS complete,
        fields[list_position(titles, 'member_number')] AS member, fields[list_position(titles, 'date')] AS day,
        fields[list_position(titles, 'itemdescription')] AS item,
        if(regexp_full_match(member, '[+-]?[0-9]+'), try_cast(member AS BIGINT), NULL) AS member_id,
        regexp_replace(regexp_replace(day, '^(\d\d)-(\d\d)-(\d{4})$', '\3-\2-\1'),
            '^(\d{4})/(\d\d)/(\d\d)$', '\1-\2-\3') AS iso,
        if(regexp_full_match(iso, '\d{4}-\d\d-\d\d') AND iso >= '0001', try_cast(iso AS DATE), NULL) AS purchase_date
    FROM lines LEFT JOIN headers USING (file_id) WHERE line_no <> 1 AND trim(line_text) <> '')
SELECT file_id, line_no, member_id, purchase_date, item,
    CASE WHEN complete IS NOT TRUE THEN 'bad_header' WHEN member NOTNULL AND member_id ISNULL THEN 'bad_member'
        WHEN day NOTNULL AND purchase_date ISNULL THEN 'bad_date'
        WHEN member ISNULL OR day ISNULL OR item ISNULL THEN 'missing_value' END AS problem
FROM located"""
