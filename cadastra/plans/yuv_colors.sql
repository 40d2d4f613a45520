-- YUV of the min-max scaled red, green and blue band means (training range).
WITH p AS (SELECT 'train' AS source, * FROM (SELECT DISTINCT ON (ID) * EXCLUDE (CLASE) FROM parcels_train)
           UNION ALL SELECT 'score' AS source, * FROM (SELECT DISTINCT ON (ID) * FROM parcels_score)),
m AS (SELECT source, ID,
  list_avg([Q_R_4_0_0, Q_R_4_0_1, Q_R_4_0_2, Q_R_4_0_3, Q_R_4_0_4, Q_R_4_0_5, Q_R_4_0_6, Q_R_4_0_7, Q_R_4_0_8, Q_R_4_0_9, Q_R_4_1_0]) AS r,
  list_avg([Q_G_3_0_0, Q_G_3_0_1, Q_G_3_0_2, Q_G_3_0_3, Q_G_3_0_4, Q_G_3_0_5, Q_G_3_0_6, Q_G_3_0_7, Q_G_3_0_8, Q_G_3_0_9, Q_G_3_1_0]) AS g,
  list_avg([Q_B_2_0_0, Q_B_2_0_1, Q_B_2_0_2, Q_B_2_0_3, Q_B_2_0_4, Q_B_2_0_5, Q_B_2_0_6, Q_B_2_0_7, Q_B_2_0_8, Q_B_2_0_9, Q_B_2_1_0]) AS b
  FROM p),
s AS (SELECT min(r) AS r0, max(r) AS r1, min(g) AS g0, max(g) AS g1, min(b) AS b0, max(b) AS b1 FROM m WHERE source = 'train'),
x AS (SELECT source, ID,
  CASE WHEN r1 = r0 THEN (CASE WHEN r IS NOT NULL THEN 0.0 END) ELSE (r - r0) / (r1 - r0) END AS R,
  CASE WHEN g1 = g0 THEN (CASE WHEN g IS NOT NULL THEN 0.0 END) ELSE (g - g0) / (g1 - g0) END AS G,
  CASE WHEN b1 = b0 THEN (CASE WHEN b IS NOT NULL THEN 0.0 END) ELSE (b - b0) / (b1 - b0) END AS B
  FROM m, s)
SELECT source, ID,
  0.299 * R + 0.587 * G + 0.114 * B AS Y,
  -0.147 * R - 0.289 * G + 0.436 * B AS U,
  0.615 * R - 0.515 * G - 0.100 * B AS V
FROM x
