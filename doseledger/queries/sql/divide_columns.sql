-- uses: derive_arithmetic
SELECT *, nullif(reached / missed, 'NaN') AS odds FROM derive_arithmetic
