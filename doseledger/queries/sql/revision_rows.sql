SELECT DISTINCT revision_id, country AS country_code, year, type, withdrawn, revised_at,
       if(isnan(value_transformed), NULL, value_transformed) AS amount
FROM spending_revisions
WHERE country IS NOT NULL AND type IS NOT NULL
