-- uses: fiscal_steps
WITH anchors AS (
    SELECT country_code, 'deflator' AS anchor, max(ngdp_d) FILTER (year = 2024) AS own_value
    FROM fiscal_steps GROUP BY ALL
    UNION ALL
    SELECT country_code, 'fx', max(fx) FILTER (year = 2024) FROM fiscal_steps GROUP BY ALL
)
SELECT a.*, d.country_code AS donor_code, d.own_value AS filled_value,
       d.country_code IS NOT NULL AND d.country_code <> a.country_code AS borrowed
FROM anchors a
ASOF LEFT JOIN (SELECT * FROM anchors WHERE own_value IS NOT NULL) d
  ON d.anchor = a.anchor AND d.country_code >= a.country_code
