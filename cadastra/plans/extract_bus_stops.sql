-- Two-number literals of the triple table as (lon, lat).
WITH d AS (SELECT DISTINCT network, subject, predicate, object FROM transit_triples WHERE is_literal),
t AS (SELECT *, regexp_split_to_array(regexp_replace(object, '^\s+|\s+$', '', 'g'), '\s+') AS tok FROM d)
SELECT network, subject, predicate, object, CAST(tok[2] AS DOUBLE) AS lon, CAST(tok[1] AS DOUBLE) AS lat
FROM t
WHERE len(tok) = 2 AND regexp_full_match(tok[1], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(tok[2], '[+-]?[0-9]+(\.[0-9]+)?')
