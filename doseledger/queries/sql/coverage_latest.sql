-- uses: coverage_rows
WITH latest AS (
    SELECT *, count(*) OVER same_key AS n_rows
    FROM coverage_rows
    WHERE country_code IS NOT NULL AND vaccinecode IS NOT NULL AND coverage_category IS NOT NULL
    WINDOW same_key
        AS (PARTITION BY country_code, year, vaccinecode, coverage_category, district_id)
    QUALIFY row_number() OVER (same_key ORDER BY updated_at DESC, percentage DESC NULLS LAST,
                                                 targetnumber DESC NULLS LAST) = 1
)
SELECT year,
       row_number() OVER (PARTITION BY year ORDER BY country_code, vaccinecode, coverage_category,
                                                     district_id NULLS LAST) AS row_no,
       country_code AS country, vaccinecode, coverage_category, district_id, percentage,
       targetnumber, updated_at, n_rows
FROM latest
