-- uses: zero_dose_countries
WITH ranking AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY zerodose DESC, country_code) AS place,
           zerodose / nullif(sum(zerodose) OVER (PARTITION BY year), 0) AS share
    FROM zero_dose_countries
)
SELECT r.year, r.place::INT AS place, r.country_code, r.zerodose, r.share,
       sum(r.share) OVER (PARTITION BY r.year ORDER BY r.place) AS cumulative_share,
       p.place AS previous_place
FROM ranking r
LEFT JOIN ranking p ON p.country_code = r.country_code AND p.year = r.year - 1
WHERE r.place <= 20
