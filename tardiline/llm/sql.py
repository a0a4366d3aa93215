"""Independent DuckDB SQL reference implementations for the parts of the corpus queries that can be checked exactly."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)"""

SOURCE_SIZES = f"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len({_WORDS}) AS size FROM documents)"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(w) - 2, 2)),
                                 lambda i: array_to_string(w[i:i + 3], ' '))) AS shingle
    FROM split WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
totals AS (SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS w, count(*) AS f
    FROM (SELECT lang, unnest(list_transform(range(1, len(w) - size + 2),
                                             lambda i: array_to_string(w[i:i + size - 1], ' '))) AS phrase
          FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces))
    GROUP BY lang, phrase HAVING f >= 30),
scored AS (
    SELECT c.lang, c.phrase, c.f AS a, x.f AS l, y.f AS r, (2000000::HUGEINT * c.f // (x.f + y.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(w))) AS k FROM frequent) c
    JOIN frequent x ON x.lang = c.lang AND x.phrase = array_to_string(c.w[:k], ' ')
    JOIN frequent y ON y.lang = c.lang AND y.phrase = array_to_string(c.w[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1),
enclosed AS (
    SELECT lang, array_to_string(part, ' ') AS phrase, f
    FROM (SELECT *, unnest([w[1:2], w[2:3], w[3:4], w[1:3], w[2:4]]) AS part FROM frequent) WHERE len(part) < len(w))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored s JOIN totals USING (lang)
WHERE NOT EXISTS (FROM enclosed e WHERE e.lang = s.lang AND e.phrase = s.phrase AND 100 * e.f >= 80 * s.a)
QUALIFY rank <= 2000"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH windows AS MATERIALIZED (
    SELECT coalesce(item_id::VARCHAR, '') AS item, least(len(w), 10) AS size,
           unnest(list_transform(range(1, greatest(len(w) - 8, 2)),
                                 lambda i: array_to_string(w[i:i + 9], ' '))) AS words
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS w FROM benchmark) WHERE len(w) > 0),
split AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
occurrences AS (
    SELECT doc_id, item, unnest(range(place, place + windows.size)) AS word
    FROM (SELECT doc_id, unnest(range(1, len(w) - size + 2)) AS place,
                 unnest(list_transform(range(1, len(w) - size + 2),
                                       lambda i: array_to_string(w[i:i + size - 1], ' '))) AS words
          FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM split))
    JOIN windows USING (words)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS items
    FROM occurrences GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)"""
