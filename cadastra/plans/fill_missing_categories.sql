-- Missing quality grades replaced by an explicit category.
SELECT DISTINCT ON (ID) ID, coalesce(CADASTRALQUALITYID, 'CADASTRALQUALITYID_Ausente') AS CADASTRALQUALITYID
FROM parcels_train
