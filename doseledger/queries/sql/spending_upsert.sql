-- uses: spending_rows, revision_rows
WITH filed AS (
    SELECT DISTINCT ON (raw_code, year, type) raw_code AS country_code, year, type, amount,
           updated_at
    FROM spending_rows WHERE raw_code IS NOT NULL AND type IS NOT NULL
    ORDER BY updated_at DESC, amount DESC NULLS LAST
), winners AS (
    SELECT DISTINCT ON (country_code, year, type) * FROM revision_rows
    ORDER BY revised_at DESC, revision_id DESC
)
SELECT country_code, year, type, amount AS value, revision_id, revised_at AS changed_at
FROM winners WHERE NOT withdrawn
UNION ALL
SELECT country_code, year, type, amount, NULL, updated_at
FROM filed ANTI JOIN winners USING (country_code, year, type)
