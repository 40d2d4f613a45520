-- Floors clipped to [0, 25], recoded quality to [0, 12], NULL kept.
WITH p AS (SELECT DISTINCT ON (ID) ID, MAXBUILDINGFLOOR AS f,
             regexp_replace(CADASTRALQUALITYID, '^([1-9])\.0$', '\1') AS g FROM parcels_train),
q AS (SELECT ID, CASE WHEN isfinite(f) THEN f END AS f,
        CAST(CASE g WHEN 'A' THEN 12 WHEN 'B' THEN 11 WHEN 'C' THEN 10 WHEN '1' THEN 9 WHEN '2' THEN 8
          WHEN '3' THEN 7 WHEN '4' THEN 6 WHEN '5' THEN 4 WHEN '6' THEN 3 WHEN '7' THEN 2 WHEN '8' THEN 1 WHEN '9' THEN 0 END AS DOUBLE) AS qv
      FROM p)
SELECT ID,
  CASE WHEN f < 0 THEN 0.0 WHEN f > 25 THEN 25.0 ELSE f END AS MAXBUILDINGFLOOR,
  CASE WHEN qv < 0 THEN 0.0 WHEN qv > 12 THEN 12.0 ELSE qv END AS quality
FROM q
