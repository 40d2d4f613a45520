-- One row per census line with the text figures read as numbers.
WITH one AS (SELECT DISTINCT ON (src_line) * FROM census_postal),
num AS (
  SELECT src_line,
         regexp_replace(trim(CODIGO_POSTAL), '\.0$', '') AS CODIGO_POSTAL,
         trim(edad_media) AS edad_media, trim(p_poblacion_menor_de_18) AS p_poblacion_menor_de_18,
         trim(p_poblacion_mayor_65) AS p_poblacion_mayor_65, trim(media_personas_por_hogar) AS media_personas_por_hogar,
         trim(p_hogares_unipersonales) AS p_hogares_unipersonales, trim(poblacion_cp) AS poblacion_cp,
         trim(poblacion_municipio) AS poblacion_municipio,
         trim(replace(renta_media_por_hogar, ',', '')) AS renta_media_por_hogar
  FROM one)
SELECT src_line, CODIGO_POSTAL,
  CASE WHEN regexp_full_match(edad_media, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(edad_media AS DOUBLE) END AS edad_media,
  CASE WHEN regexp_full_match(p_poblacion_menor_de_18, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(p_poblacion_menor_de_18 AS DOUBLE) END AS p_poblacion_menor_de_18,
  CASE WHEN regexp_full_match(p_poblacion_mayor_65, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(p_poblacion_mayor_65 AS DOUBLE) END AS p_poblacion_mayor_65,
  CASE WHEN regexp_full_match(media_personas_por_hogar, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(media_personas_por_hogar AS DOUBLE) END AS media_personas_por_hogar,
  CASE WHEN regexp_full_match(p_hogares_unipersonales, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(p_hogares_unipersonales AS DOUBLE) END AS p_hogares_unipersonales,
  CASE WHEN regexp_full_match(poblacion_cp, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(poblacion_cp AS DOUBLE) END AS poblacion_cp,
  CASE WHEN regexp_full_match(poblacion_municipio, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(poblacion_municipio AS DOUBLE) END AS poblacion_municipio,
  CASE WHEN regexp_full_match(renta_media_por_hogar, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(renta_media_por_hogar AS DOUBLE) END AS renta_media_por_hogar
FROM num
