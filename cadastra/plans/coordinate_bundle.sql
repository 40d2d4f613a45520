-- Sphere embedding, rotations about the training mean, squares and product of raw positions.
WITH p AS (SELECT 'train' AS source, ID, CAST(X AS DOUBLE) AS X, CAST(Y AS DOUBLE) AS Y FROM (SELECT DISTINCT ON (ID) * FROM parcels_train)
           UNION ALL SELECT 'score' AS source, ID, CAST(X AS DOUBLE), CAST(Y AS DOUBLE) FROM (SELECT DISTINCT ON (ID) * FROM parcels_score)),
o AS (SELECT avg(X) AS ox, avg(Y) AS oy FROM p WHERE source = 'train')
SELECT source, ID, cos(X) * cos(Y) AS GEO_X, cos(X) * sin(Y) AS GEO_Y, sin(X) AS GEO_Z,
  ox - (Y - oy) AS x_rot_90, oy + (X - ox) AS y_rot_90, ox - (X - ox) AS x_rot_180, oy - (Y - oy) AS y_rot_180,
  X * X AS lat_2, Y * Y AS lon_2, X * Y AS latxlon
FROM p, o
