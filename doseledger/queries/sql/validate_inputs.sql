-- uses: fact_rows
WITH judged AS (
    SELECT *, [entity] || if(source_table = 'coverage', details[1:2], details) AS text_keys,
           CASE WHEN len([k FOR k IN text_keys IF coalesce(trim(k, ' '), '') = '']) > 0
                THEN 'missing_key'
                WHEN year NOT BETWEEN 2018 AND 2025 THEN 'bad_year'
                WHEN measure < 0 THEN 'negative'
                WHEN measure IS NULL THEN 'missing_value' ELSE 'ok' END AS outcome
    FROM fact_rows WHERE source_table NOT LIKE 'gni%'
)
SELECT source_table, year, outcome, outcome NOT IN ('missing_value', 'ok') AS quarantined,
       count(*) AS n_rows
FROM judged
GROUP BY ALL
