-- Spending with NaN as null, and its four texts both as filed (raw_) and as published.
SELECT s.country AS raw_code, nameworken AS raw_name, whoregionc AS raw_region,
       gavi_income_status AS raw_gavi,
       coalesce(c.label, s.country) AS country_code, coalesce(n.label, nameworken) AS country,
       coalesce(r.label, whoregionc) AS region, coalesce(g.label, gavi_income_status) AS gavi,
       year, type, if(isnan(value_transformed), NULL, value_transformed) AS amount, updated_at
FROM spending s
LEFT JOIN label_map c ON c.raw_label = s.country
LEFT JOIN label_map n ON n.raw_label = nameworken
LEFT JOIN label_map r ON r.raw_label = whoregionc
LEFT JOIN label_map g ON g.raw_label = gavi_income_status
