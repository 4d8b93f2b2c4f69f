WITH spelt AS (
    SELECT DISTINCT nameworken,
           regexp_replace(lower(strip_accents(nameworken)), '[^a-z0-9]', '', 'g') AS plain
    FROM spending WHERE nameworken IS NOT NULL
), strays AS (
    SELECT name, count(*) AS n_rows,
           regexp_replace(lower(strip_accents(name)), '[^a-z0-9]', '', 'g') AS plain
    FROM bop ANTI JOIN spelt ON name = nameworken WHERE name IS NOT NULL GROUP BY name
), closest AS (
    SELECT name, nameworken, levenshtein(a.plain, b.plain) AS distance
    FROM strays a JOIN spelt b ON abs(len(a.plain) - len(b.plain)) <= 2
    WHERE a.plain <> '' AND b.plain <> '' AND distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY name)
)
SELECT name, n_rows, min(nameworken) AS suggestion, min(distance)::INT AS distance,
       count(nameworken) AS n_best
FROM strays LEFT JOIN closest USING (name)
GROUP BY name, n_rows
