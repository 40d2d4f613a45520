-- Mean of each band's present quantiles and its p90 - p10 spread, per parcel.
WITH p AS (SELECT 'train' AS source, * FROM (SELECT DISTINCT ON (ID) * EXCLUDE (CLASE) FROM parcels_train)
           UNION ALL SELECT 'score' AS source, * FROM (SELECT DISTINCT ON (ID) * FROM parcels_score))
SELECT source, ID,
  list_avg([Q_R_4_0_0, Q_R_4_0_1, Q_R_4_0_2, Q_R_4_0_3, Q_R_4_0_4, Q_R_4_0_5, Q_R_4_0_6, Q_R_4_0_7, Q_R_4_0_8, Q_R_4_0_9, Q_R_4_1_0]) AS media_R,
  Q_R_4_0_9 - Q_R_4_0_1 AS std_R,
  list_avg([Q_G_3_0_0, Q_G_3_0_1, Q_G_3_0_2, Q_G_3_0_3, Q_G_3_0_4, Q_G_3_0_5, Q_G_3_0_6, Q_G_3_0_7, Q_G_3_0_8, Q_G_3_0_9, Q_G_3_1_0]) AS media_G,
  Q_G_3_0_9 - Q_G_3_0_1 AS std_G,
  list_avg([Q_B_2_0_0, Q_B_2_0_1, Q_B_2_0_2, Q_B_2_0_3, Q_B_2_0_4, Q_B_2_0_5, Q_B_2_0_6, Q_B_2_0_7, Q_B_2_0_8, Q_B_2_0_9, Q_B_2_1_0]) AS media_B,
  Q_B_2_0_9 - Q_B_2_0_1 AS std_B,
  list_avg([Q_NIR_8_0_0, Q_NIR_8_0_1, Q_NIR_8_0_2, Q_NIR_8_0_3, Q_NIR_8_0_4, Q_NIR_8_0_5, Q_NIR_8_0_6, Q_NIR_8_0_7, Q_NIR_8_0_8, Q_NIR_8_0_9, Q_NIR_8_1_0]) AS media_NIR,
  Q_NIR_8_0_9 - Q_NIR_8_0_1 AS std_NIR
FROM p
