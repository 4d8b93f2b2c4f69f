-- uses: country_year_mart
SELECT country_code, year, region, gavi, per_infant,
       avg(per_infant) FILTER (region IS NOT NULL) OVER region_peers AS region_peer_mean,
       avg(per_infant) FILTER (gavi IS NOT NULL) OVER gavi_peers AS gavi_peer_mean,
       count(region) OVER region_peers AS n_region_peers,
       CASE WHEN region IS NOT NULL
            THEN rank() OVER (PARTITION BY region, year ORDER BY per_infant DESC) END AS region_rank
FROM country_year_mart
WHERE per_infant IS NOT NULL
WINDOW region_peers AS (PARTITION BY region, year
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
       gavi_peers AS (PARTITION BY gavi, year
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
