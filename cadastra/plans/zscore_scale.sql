-- Standardised shape, area and year columns (training mean and population deviation).
WITH p AS (SELECT 'train' AS source, * FROM (SELECT DISTINCT ON (ID) * EXCLUDE (CLASE) FROM parcels_train)
           UNION ALL SELECT 'score' AS source, * FROM (SELECT DISTINCT ON (ID) * FROM parcels_score)),
s AS (SELECT avg(AREA) a_m, stddev_pop(AREA) a_s, avg(GEOM_R1) g1_m, stddev_pop(GEOM_R1) g1_s, avg(GEOM_R2) g2_m, stddev_pop(GEOM_R2) g2_s,
             avg(GEOM_R3) g3_m, stddev_pop(GEOM_R3) g3_s, avg(GEOM_R4) g4_m, stddev_pop(GEOM_R4) g4_s,
             avg(CONTRUCTIONYEAR) y_m, stddev_pop(CONTRUCTIONYEAR) y_s FROM p WHERE source = 'train')
SELECT source, ID,
  CASE WHEN a_s = 0 THEN 0.0 ELSE (AREA - a_m) / a_s END AS z_AREA,
  CASE WHEN g1_s = 0 THEN 0.0 ELSE (GEOM_R1 - g1_m) / g1_s END AS z_GEOM_R1,
  CASE WHEN g2_s = 0 THEN 0.0 ELSE (GEOM_R2 - g2_m) / g2_s END AS z_GEOM_R2,
  CASE WHEN g3_s = 0 THEN 0.0 ELSE (GEOM_R3 - g3_m) / g3_s END AS z_GEOM_R3,
  CASE WHEN g4_s = 0 THEN 0.0 ELSE (GEOM_R4 - g4_m) / g4_s END AS z_GEOM_R4,
  CASE WHEN y_s = 0 THEN 0.0 ELSE (CONTRUCTIONYEAR - y_m) / y_s END AS z_CONTRUCTIONYEAR
FROM p, s
