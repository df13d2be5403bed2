"""DuckDB reference queries for the text feature, similarity and content-based recommendation jobs."""

from aislewise.plans.shared_sql import CARTS


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value}) * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 1 << bits)} | (({value}) >> {32 - bits}))"


_WORDS = r"""CASE WHEN regexp_full_match(item, '[\s\v]+') THEN []
    ELSE string_split(regexp_replace(regexp_replace(lower(item), '[\s\v]+$', ''), '[\s\v]', ' ', 'g'), ' ') END"""

_TOKENS = f"""
sold AS MATERIALIZED (SELECT item, count(*) AS n_lines FROM purchase_lines WHERE item IS NOT NULL GROUP BY item),
tokens AS MATERIALIZED (SELECT *, unnest({_WORDS}) AS token FROM sold)"""

# A token's hash slot is the MurmurHash3 (x86, 32-bit, seed 42) of its UTF-8 bytes, as a signed integer, modulo 100.
_HASHED_TERMS = f"""
blocks AS (
    SELECT token, strlen(token) AS size, hex(encode(token)) || '00000000' AS digits,
        [digits[8 * i + 1 : 8 * i + 8] FOR i IN range(size // 4 + 1)] AS chunks,
        [('0x' || c[7:8] || c[5:6] || c[3:4] || c[1:2])::UBIGINT FOR c IN chunks] AS numbers,
        [{_multiply_uint32(_rotate_left_uint32(_multiply_uint32("k", 0xCC9E2D51), 15), 0x1B873593)} FOR k IN numbers] AS mixed
    FROM (SELECT DISTINCT token FROM tokens)),
hashes AS (
    SELECT token,
        list_reduce(
            mixed[1 : size // 4],
            lambda h, k: ({_rotate_left_uint32("xor(h, k)", 13)} * 5 + {0xE6546B64}::UBIGINT) % 4294967296::UBIGINT,
            42::UBIGINT) AS body,
        xor(xor(body, mixed[-1]), size::UBIGINT) AS h0,
        {_multiply_uint32("xor(h0, h0 >> 16)", 0x85EBCA6B)} AS h1,
        {_multiply_uint32("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2,
        xor(h2, h2 >> 16)::BIGINT AS h3
    FROM blocks),
terms AS (SELECT token, ((if(h3 >= 2147483648, h3 - 4294967296, h3) % 100 + 100) % 100)::INT AS term FROM hashes)"""

_WEIGHTS_AND_SCORES = """
weights AS MATERIALIZED (
    SELECT *, tf * idf AS weight FROM (
        SELECT item, n_lines, term, count(*) AS tf,
            ln(((SELECT sum(n_lines) FROM sold) + 1) / (sum(n_lines) OVER (PARTITION BY term) + 1)) AS idf
        FROM tokens JOIN terms USING (token) GROUP BY item, n_lines, term)),
products AS (
    SELECT x.item AS item_a, y.item AS item_b, sum(x.weight * y.weight) AS product
    FROM weights x JOIN weights y USING (term) GROUP BY ALL),
scores AS (
    SELECT a.item AS item_a, b.item AS item_b, coalesce(product, 0) AS similarity, a.n_lines * b.n_lines AS line_pairs
    FROM sold a JOIN sold b ON a.item <> b.item LEFT JOIN products p ON p.item_a = a.item AND p.item_b = b.item)"""

_HASHED_TFIDF_CTES = f"{_TOKENS}, {_HASHED_TERMS}, {_WEIGHTS_AND_SCORES}"
_UNHASHED_TFIDF_CTES = f"{_TOKENS}, terms AS (SELECT DISTINCT token, token AS term FROM tokens), {_WEIGHTS_AND_SCORES}"


def _build_recommendations_sql(key: str) -> str:
    """Build SQL that ranks items outside a cart by maximum similarity; requires a ``held(<key>, wanted, item)`` CTE."""
    return f"""
candidates AS (
    SELECT {key}, wanted, item_b AS item, max(similarity) AS similarity
    FROM held JOIN scores ON item = item_a GROUP BY {key}, wanted, item_b)
SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY round(similarity, 6) DESC, item) AS rank,
    item, similarity
FROM candidates ANTI JOIN held USING ({key}, item) QUALIFY rank <= wanted"""


def _build_top_line_pairs_sql(scores_sql: str) -> str:
    """Build SQL that repeats each scored pair once per line pair and ranks those whose ``item_a`` is in the cart."""
    return f"""
WITH {CARTS},
entries AS (
    SELECT request_id, wanted, item_b AS item, similarity, unnest(range(least(line_pairs, wanted)))
    FROM (SELECT request_id, wanted, unnest(items) AS item_a FROM carts) JOIN ({scores_sql}) USING (item_a))
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 6) DESC, item) AS rank,
    item, similarity
FROM entries QUALIFY rank <= wanted"""


ITEM_TOKENS = f"SELECT member_id, purchase_date, item, {_WORDS} AS words FROM purchase_lines WHERE item NOTNULL"

TERM_FREQUENCIES = (
    f"WITH {_HASHED_TFIDF_CTES} SELECT item, term AS slot, tf, n_lines FROM weights"
)

TFIDF_WEIGHTS = (
    f"WITH {_HASHED_TFIDF_CTES} SELECT item, term AS slot, idf, weight FROM weights"
)

DENSE_FEATURES = f"""
WITH {_HASHED_TFIDF_CTES}
SELECT item, n_lines,
    if(item IS NULL, [], [coalesce(by_slot[slot::INT], 0) FOR slot IN range(100)]) AS dense_features
FROM (SELECT item, count(*) AS n_lines FROM purchase_lines GROUP BY item)
LEFT JOIN (SELECT item, map_from_entries(list((term, weight))) AS by_slot FROM weights GROUP BY item) USING (item)"""

ITEM_SIMILARITY = f"WITH {_HASHED_TFIDF_CTES} SELECT * FROM scores WHERE similarity > 0 ORDER BY similarity DESC"

FIRST_SLOT_SIMILARITY = f"""
WITH {_HASHED_TFIDF_CTES}, first_slot AS (FROM weights WHERE term = 0)
SELECT item_a, item_b, coalesce(a.weight * b.weight, 0) AS similarity, line_pairs
FROM scores LEFT JOIN first_slot a ON a.item = item_a LEFT JOIN first_slot b ON b.item = item_b"""

NEAREST_NEIGHBORS = f"""
WITH {_UNHASHED_TFIDF_CTES}
SELECT item_a AS item, row_number() OVER (PARTITION BY item_a ORDER BY round(similarity, 6) DESC, item_b) AS rank,
    item_b AS neighbor, similarity
FROM scores WHERE similarity > 0 QUALIFY rank <= 2"""

CART_RECOMMENDATIONS = f"""
WITH {_HASHED_TFIDF_CTES}, {CARTS}, held AS (SELECT request_id, wanted, unnest(items) AS item FROM carts),
{_build_recommendations_sql("request_id")}"""

MEMBER_RECOMMENDATIONS = f"""
WITH {_HASHED_TFIDF_CTES}, held AS (SELECT DISTINCT member_id, 2 AS wanted, item FROM purchase_lines WHERE member_id NOTNULL),
{_build_recommendations_sql("member_id")}"""

CART_RECOMMENDATIONS_WITH_REPEATS = _build_top_line_pairs_sql(
    f"WITH {_HASHED_TFIDF_CTES} FROM scores"
)

FIRST_SLOT_RECOMMENDATIONS = _build_top_line_pairs_sql(FIRST_SLOT_SIMILARITY)
