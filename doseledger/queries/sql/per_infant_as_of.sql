-- uses: group_mean, infant_rows
SELECT country_code, s.year, type, amount, p.year AS population_year, infants,
       amount / infants AS per_infant
FROM group_mean s
ASOF LEFT JOIN (SELECT raw_code, year, avg(infants) AS infants FROM infant_rows
                WHERE infants > 0 GROUP BY ALL) p ON raw_code = country_code AND p.year <= s.year
WHERE type IN ('TEV', 'TERI')
