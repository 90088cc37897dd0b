"""Reference DuckDB queries over a ``documents`` view, used to test the corpus job outputs that SQL can express."""

BOILERPLATE_FREE_TEXTS_SQL = r"""
WITH numbered AS (SELECT row_number() OVER () AS row_id, *, string_split(text, chr(10)) AS lines FROM documents),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (SELECT row_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM numbered)
),
boilerplate AS (
    SELECT trimmed FROM (SELECT DISTINCT trimmed, source FROM lines WHERE trimmed <> '')
    GROUP BY trimmed HAVING count(*) >= 8
),
rest AS (
    SELECT row_id, string_agg(line, chr(10) ORDER BY number) AS text, count(*) AS n_lines
    FROM lines ANTI JOIN boilerplate USING (trimmed) GROUP BY row_id
)
SELECT doc_id,
       CASE WHEN numbered.text IS NOT NULL THEN coalesce(rest.text, '') END AS text,
       coalesce(len(numbered.lines), 0) - coalesce(n_lines, 0) AS n_removed
FROM numbered LEFT JOIN rest USING (row_id)
"""

# DuckDB has no CRC-32, so this query also requires a `folds` table with the `held_out` flag for each `doc_id`.
WORD_COUNT_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), '')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""

# This query also requires a `benchmark` table.
BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL SELECT false, doc_id, text FROM documents
),
terms AS MATERIALIZED (
    SELECT is_item, id, row_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (SELECT row_number() OVER () AS row_id, * FROM texts)
),
corpus AS (SELECT count(DISTINCT row_id) AS n_documents, count(*) AS n_terms FROM terms WHERE NOT is_item),
postings AS (
    SELECT row_id, id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY row_id) AS length
    FROM terms WHERE NOT is_item GROUP BY row_id, id, term
),
impacts AS (
    SELECT row_id, doc_id, term,
           floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * length * n_documents // n_terms))) AS impact
    FROM postings, corpus
),
scores AS (
    SELECT terms.row_id AS query, terms.id AS item_id, doc_id, sum(impact)::BIGINT AS score
    FROM terms JOIN impacts USING (term) WHERE is_item GROUP BY terms.row_id, terms.id, impacts.row_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id NULLS LAST)::INTEGER AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
terms AS (
    SELECT row_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
),
sources AS (SELECT DISTINCT lang, source FROM texts),
vocabulary AS (SELECT lang, term, count(*) AS n FROM terms GROUP BY ALL HAVING count(DISTINCT row_id) >= 30),
counts AS (SELECT lang, source, term, count(*) AS n FROM terms GROUP BY ALL),
shares AS (
    SELECT lang, source, term, coalesce(counts.n, 0) AS n,
           1 + 1000000000::HUGEINT * (coalesce(counts.n, 0) + 5) // sum(coalesce(counts.n, 0) + 5) OVER own AS p,
           1 + 1000000000::HUGEINT * (vocabulary.n + 5) // sum(vocabulary.n + 5) OVER own AS q
    FROM sources JOIN vocabulary USING (lang) LEFT JOIN counts USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
),
differences AS (
    SELECT lang, one.source, other.source AS item, abs(one.p - other.p) AS value
    FROM shares AS one JOIN shares AS other USING (lang, term)
    UNION ALL SELECT lang, one.source, other.source, 0 FROM sources AS one JOIN sources AS other USING (lang)
),
findings AS (
    SELECT lang, source, 'pair' AS part, item, sum(value)::BIGINT AS value
    FROM differences WHERE source <> item GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 50
"""
