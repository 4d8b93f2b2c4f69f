-- uses: fiscal_subjects
-- DuckDB divides doubles as IEEE 754 does; adding 0 drops the sign of a zero divisor.
WITH yearly AS (
    SELECT *, ggx_ngdp - (ggxonlb_ngdp - ggxcnl_ngdp) AS primary_share,
           (primary_share / 100) * ngdprpc AS real_per_capita,
           (primary_share / 100) * ngdppc AS nominal_per_capita,
           nullif(ngdpdpc / ngdppc, 'NaN') AS fx
    FROM fiscal_subjects
), base AS (
    SELECT DISTINCT ON (country_code) country_code, real_per_capita + 0 AS level
    FROM yearly WHERE year >= 2023 ORDER BY year
)
SELECT y.*, nullif(anchor.ngdp_d / y.ngdp_d, 'NaN') AS coefficient,
       nullif(y.nominal_per_capita * coefficient, 'NaN') AS rebased,
       anchor.fx AS anchor_fx, nullif(rebased * anchor.fx, 'NaN') AS usd,
       CASE WHEN y.year >= 2023 THEN nullif(100 * (y.real_per_capita / level), 'NaN') END AS lcu
FROM yearly y
LEFT JOIN yearly anchor ON anchor.country_code = y.country_code AND anchor.year = 2024
LEFT JOIN base ON base.country_code = y.country_code
