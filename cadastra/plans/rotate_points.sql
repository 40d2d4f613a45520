-- Raw positions rotated by 90 and 180 degrees about the mean training position.
WITH p AS (SELECT 'train' AS source, ID, X, Y FROM (SELECT DISTINCT ON (ID) * FROM parcels_train)
           UNION ALL SELECT 'score' AS source, ID, X, Y FROM (SELECT DISTINCT ON (ID) * FROM parcels_score)),
o AS (SELECT avg(X) AS ox, avg(Y) AS oy FROM p WHERE source = 'train')
SELECT source, ID,
  ox - (Y - oy) AS x_rot_90, oy + (X - ox) AS y_rot_90,
  ox - (X - ox) AS x_rot_180, oy - (Y - oy) AS y_rot_180
FROM p, o
