-- Shape, area and year columns scaled to the training range, unclipped.
WITH p AS (SELECT 'train' AS source, * FROM (SELECT DISTINCT ON (ID) * EXCLUDE (CLASE) FROM parcels_train)
           UNION ALL SELECT 'score' AS source, * FROM (SELECT DISTINCT ON (ID) * FROM parcels_score)),
s AS (SELECT min(AREA) a0, max(AREA) a1, min(GEOM_R1) g10, max(GEOM_R1) g11, min(GEOM_R2) g20, max(GEOM_R2) g21,
             min(GEOM_R3) g30, max(GEOM_R3) g31, min(GEOM_R4) g40, max(GEOM_R4) g41,
             CAST(min(CONTRUCTIONYEAR) AS DOUBLE) y0, CAST(max(CONTRUCTIONYEAR) AS DOUBLE) y1 FROM p WHERE source = 'train')
SELECT source, ID,
  CASE WHEN a1 = a0 THEN 0.0 ELSE (AREA - a0) / (a1 - a0) END AS mm_AREA,
  CASE WHEN g11 = g10 THEN 0.0 ELSE (GEOM_R1 - g10) / (g11 - g10) END AS mm_GEOM_R1,
  CASE WHEN g21 = g20 THEN 0.0 ELSE (GEOM_R2 - g20) / (g21 - g20) END AS mm_GEOM_R2,
  CASE WHEN g31 = g30 THEN 0.0 ELSE (GEOM_R3 - g30) / (g31 - g30) END AS mm_GEOM_R3,
  CASE WHEN g41 = g40 THEN 0.0 ELSE (GEOM_R4 - g40) / (g41 - g40) END AS mm_GEOM_R4,
  CASE WHEN y1 = y0 THEN 0.0 ELSE (CONTRUCTIONYEAR - y0) / (y1 - y0) END AS mm_CONTRUCTIONYEAR
FROM p, s
