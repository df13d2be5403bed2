"""Brute-force DuckDB reference queries for the model-independent parts of the corpus jobs."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS_SQL = _WORDS_SQL.format(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Computes connected components as ``classes(id, class_id, n_links)`` from ``nodes(id)`` and symmetric ``links(a, b)``.
_COMPONENTS_CTE = """
reached(id, other) AS (SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON a = other),
classes AS (
    SELECT id, min(other) AS class_id, (SELECT count(*) FROM links WHERE a = id) AS n_links FROM reached GROUP BY id)"""

_VALID_VECTORS_CTE = """
vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0)"""

EXACT_NEIGHBORS = f"""
WITH {_VALID_VECTORS_CTE}
SELECT q.vec_id AS query_id, v.vec_id, list_distance(q.vector, v.vector) AS score
FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY score, v.vec_id) <= 10"""

# Requires a ``training(doc_id)`` table listing the documents in the training set.
UNIGRAM_SCORES = f"""
WITH tokens AS MATERIALIZED (SELECT doc_id, unnest(list_append({_LOWER_WORDS_SQL}, ' ')) AS token FROM documents),
counts AS MATERIALIZED (SELECT token, count(*) AS c FROM tokens JOIN training USING (doc_id) GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, n"""

REPEATED_PASSAGES = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, md5(string_agg(word, ' ') OVER ahead), NULL) AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
repeats AS (SELECT *, passage NOTNULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated FROM windows),
marked AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS cut FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE nodes AS (SELECT doc_id AS id, {_LOWER_WORDS_SQL} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT id, len(own) AS size, unnest(own) AS shingle FROM (
        SELECT id, list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])
        FROM nodes WHERE len(words) > 0) AS sets(id, own)),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM shingles x JOIN shingles y USING (shingle) WHERE x.id <> y.id
    GROUP BY x.id, y.id, x.size, y.size HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))),
{_COMPONENTS_CTE}
SELECT id AS doc_id, class_id, n_links, id = class_id AS kept FROM classes"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings), {_VALID_VECTORS_CTE},
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b FROM vectors x JOIN vectors y ON x.vec_id <> y.vec_id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.95),
{_COMPONENTS_CTE}
SELECT id AS vec_id, n_links, class_id AS component_id, id = class_id AS kept FROM classes"""
