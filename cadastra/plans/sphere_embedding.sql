-- Unit-sphere embedding of the raw grid values taken as radians.
SELECT ID, cos(X) * cos(Y) AS GEO_X, cos(X) * sin(Y) AS GEO_Y, sin(X) AS GEO_Z
FROM (SELECT DISTINCT ON (ID) ID, CAST(X AS DOUBLE) AS X, CAST(Y AS DOUBLE) AS Y FROM parcels_train)
