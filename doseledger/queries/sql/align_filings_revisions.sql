SELECT country AS country_code, year, type,
       CASE WHEN r.year IS NULL THEN 'filing' WHEN s.year IS NULL THEN 'revision'
            ELSE 'both' END AS side,
       if(isnan(s.value_transformed), NULL, s.value_transformed) AS filed_value, updated_at,
       revision_id, if(isnan(r.value_transformed), NULL, r.value_transformed) AS revised_value,
       withdrawn, revised_at
FROM spending s FULL JOIN (SELECT DISTINCT * FROM spending_revisions) r USING (country, year, type)
