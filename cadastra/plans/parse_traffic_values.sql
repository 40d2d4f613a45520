-- Counters without the '-' placeholder, peak hour and volume read as plain decimals.
SELECT feature_id,
       CASE WHEN regexp_full_match(trim(HP_T), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(HP_T) AS DOUBLE) END AS hora_punta,
       CASE WHEN regexp_full_match(trim(VALOR_HP_T), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(VALOR_HP_T) AS DOUBLE) END AS trafico_hora_punta
FROM traffic_links
WHERE coalesce(HP_T, '') <> '-' AND coalesce(VALOR_HP_T, '') <> '-'
