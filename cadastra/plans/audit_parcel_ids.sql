-- Row counts, conflicting repeats and overlap of IDs across the two parcel files.
WITH t AS (SELECT ID, count(*) AS n, count(DISTINCT t) > 1 AS c FROM parcels_train t GROUP BY ID),
     s AS (SELECT ID, count(*) AS n, count(DISTINCT s) > 1 AS c FROM parcels_score s GROUP BY ID)
SELECT coalesce(t.ID, s.ID) AS ID, coalesce(t.n, 0) AS train_rows, coalesce(s.n, 0) AS score_rows,
       coalesce(t.c, false) OR coalesce(s.c, false) AS conflicting, t.ID IS NOT NULL AND s.ID IS NOT NULL AS in_both
FROM t FULL OUTER JOIN s ON t.ID = s.ID
