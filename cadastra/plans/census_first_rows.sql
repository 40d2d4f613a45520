-- Earliest census line per normalised postal code.
SELECT regexp_replace(trim(CODIGO_POSTAL), '\.0$', '') AS CODIGO_POSTAL, min(src_line) AS src_line
FROM census_postal
GROUP BY 1
