-- uses: country_year_mart, zero_dose_rows
SELECT country_code, year, zerodose, teri / (infants - zerodose) AS per_child_reached,
       per_child_reached * zerodose AS gap_usd
FROM country_year_mart
JOIN (SELECT country_code, year, avg(zerodose) AS zerodose FROM zero_dose_rows
      WHERE percentage >= 0 AND targetnumber >= 0 GROUP BY ALL) USING (country_code, year)
WHERE teri > 0 AND zerodose >= 0 AND infants > zerodose
