-- Geography keys listed more than once, and whether the copies disagree.
WITH geo AS (
    SELECT geo_key, pincode, city,
           CASE WHEN city IN ('HALVERTON', 'HALVERTON EAST', 'MIRBECK', 'OSSLAND', 'TARNE VALE') THEN 'HALVERTON METRO'
                ELSE city_combined END AS destination_city
    FROM geo_dim
)
SELECT g.geo_key, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM geo_dim d WHERE d.geo_key = g.geo_key)) AS distinct_rows,
       count(DISTINCT g.destination_city) + max(CASE WHEN g.destination_city IS NULL THEN 1 ELSE 0 END) AS labels,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM geo_dim d WHERE d.geo_key = g.geo_key)) > 1 AS conflicting
FROM geo g
GROUP BY g.geo_key
HAVING count(*) > 1
