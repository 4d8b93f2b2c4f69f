WITH cells AS (
    SELECT 1 AS edition, iso, subject_code, estimates_start_after, heading, cell
    FROM macro_export UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^y[0-9]{4}$')))
    UNION ALL
    SELECT 2, iso, subject_code, estimates_start_after, heading, cell
    FROM macro_update UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^y[0-9]{4}$')))
)
SELECT edition, iso AS country_code, subject_code, heading[2:]::INT AS year, cell,
       trim(replace(cell, ',', ''), ' ') AS bare,
       CASE WHEN cell = '--' THEN 0
            WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(bare AS DOUBLE) END AS value,
       CASE WHEN regexp_full_match(estimates_start_after, ' *[0-9]{1,4} *')
            THEN try_cast(estimates_start_after AS INT) END AS last_observed
FROM cells
WHERE iso <> '' AND subject_code <> '' AND heading >= 'y2011'
