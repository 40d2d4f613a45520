-- Shoelace area of each postal zone row, exterior minus holes, summed over polygons.
WITH z AS (SELECT feature_id, code, geom FROM zone_polygons WHERE zone_set = 'postal'),
rings AS (SELECT feature_id, pi, ri, ring FROM (
            SELECT feature_id, generate_subscripts(geom.parts, 1) AS pi, unnest(geom.parts) AS part FROM z WHERE geom IS NOT NULL)
          , LATERAL (SELECT generate_subscripts(part, 1) AS ri, unnest(part) AS ring)),
ra AS (SELECT feature_id, pi, ri,
         abs(list_sum(list_transform(range(1, len(ring)), lambda i:
           (ring[i].x - ring[1].x) * (ring[i + 1].y - ring[1].y) - (ring[i + 1].x - ring[1].x) * (ring[i].y - ring[1].y))) / 2) AS a
       FROM rings),
pa AS (SELECT feature_id, pi, sum(CASE WHEN ri = 1 THEN a ELSE -a END) AS a FROM ra GROUP BY ALL),
fa AS (SELECT feature_id, sum(a) AS area FROM pa GROUP BY feature_id)
SELECT z.feature_id, z.code, fa.area FROM z LEFT JOIN fa USING (feature_id)
