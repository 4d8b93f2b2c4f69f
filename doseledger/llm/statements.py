"""DuckDB reference queries for testing the SQL-expressible parts of the corpus queries."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' ')
    )) AS passage
    FROM split WHERE item_id IS NOT NULL AND len(words) > 0
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split WHERE doc_id IS NOT NULL
),
passages AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + windows.size)) AS place
    FROM passages, (SELECT DISTINCT size FROM windows) sizes, windows
    WHERE windows.size = sizes.size AND passage = array_to_string(ahead[1:sizes.size], ' ')
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id) WHERE doc_id IS NOT NULL
"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS response
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(response = page_id, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to, NULL::TEXT AS problem
FROM payloads
"""

UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    fsum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

LICENSE_FAMILY_NAMES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
phrases (label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
        ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
),
places AS (
    SELECT doc_id, label, unnest(list_filter(
        range(len(words)), lambda i: words[i + 1:i + len(phrase)] = phrase)) AS place
    FROM split JOIN phrases ON list_has_all(words, phrase)
),
totals AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM split LEFT JOIN totals USING (doc_id)
"""

LEXICAL_RANKING = r"""
WITH terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT DISTINCT NULL, item_id, text FROM benchmark
    )
),
postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE doc_id IS NOT NULL GROUP BY doc_id, term
),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings),
parts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_documents // n_terms))) AS part
    FROM postings, corpus
),
scores AS (
    SELECT item_id, parts.doc_id, sum(part)::BIGINT AS score
    FROM terms JOIN parts USING (term) WHERE terms.doc_id IS NULL GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
