-- uses: edition_cells
SELECT country_code, year,
       avg(value) FILTER (subject_code = 'GGX_NGDP') AS ggx_ngdp,
       avg(value) FILTER (subject_code = 'GGXONLB_NGDP') AS ggxonlb_ngdp,
       avg(value) FILTER (subject_code = 'GGXCNL_NGDP') AS ggxcnl_ngdp,
       avg(value) FILTER (subject_code = 'NGDPRPC') AS ngdprpc,
       avg(value) FILTER (subject_code = 'NGDPPC') AS ngdppc,
       avg(value) FILTER (subject_code = 'NGDP_D') AS ngdp_d,
       avg(value) FILTER (subject_code = 'NGDPDPC') AS ngdpdpc,
       count(DISTINCT subject_code)::INT AS n_subjects
FROM edition_cells
WHERE edition = 1 AND value IS NOT NULL
GROUP BY ALL
