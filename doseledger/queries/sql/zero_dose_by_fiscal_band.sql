-- uses: zero_dose_countries, fiscal_band
WITH bands AS (
    SELECT year, coalesce(band, 0) AS band, count(*) AS n_countries, sum(zerodose) AS zerodose
    FROM (SELECT country_code, zerodose, unnest(range(2024, 2030))::INT AS year
          FROM zero_dose_countries z WHERE z.year = 2022)
    LEFT JOIN fiscal_band USING (country_code, year)
    GROUP BY ALL
)
SELECT *, zerodose / nullif(sum(zerodose) OVER (PARTITION BY year), 0) AS share FROM bands
