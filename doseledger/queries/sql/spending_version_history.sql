-- uses: revision_rows
SELECT revision_id, country_code, year, type, (row_number() OVER figure)::INT AS version_no,
       amount AS value, revised_at AS valid_from, lead(revised_at) OVER figure AS valid_to,
       valid_to IS NULL AS is_current
FROM revision_rows
WINDOW figure AS (PARTITION BY country_code, year, type ORDER BY revised_at, revision_id)
QUALIFY NOT withdrawn
