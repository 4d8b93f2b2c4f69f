-- uses: per_infant_rows
SELECT raw_code AS country_code, year, raw_name AS country, type, amount, infants,
       thousandths / 1000 AS per_infant
FROM per_infant_rows
