-- Position of the largest stand-in class score, lowest on ties, and its label.
WITH p AS (SELECT DISTINCT ON (ID) * FROM parcels_train),
l AS (SELECT CLASE, CAST(row_number() OVER (ORDER BY CLASE COLLATE "C") - 1 AS INTEGER) AS class_index FROM (SELECT DISTINCT CLASE FROM p)),
s AS (SELECT ID, [Q_R_4_0_5, Q_G_3_0_5, Q_B_2_0_5, Q_NIR_8_0_5, Q_R_4_0_9, Q_G_3_0_9, Q_B_2_0_9] AS v FROM p),
a AS (SELECT ID, CAST(list_position(v, list_max(v)) - 1 AS INTEGER) AS class_index FROM s)
SELECT a.ID, a.class_index, l.CLASE FROM a LEFT JOIN l USING (class_index)
