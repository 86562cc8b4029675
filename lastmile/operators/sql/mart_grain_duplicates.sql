-- Grain groups stored more than once in the mart, and whether the copies differ.
WITH per_row AS (SELECT *, count(*) AS n FROM mart_history GROUP BY ALL)
SELECT reporting_date, destination_city, seller_type, payment_type,
       CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM per_row
GROUP BY reporting_date, destination_city, seller_type, payment_type
HAVING sum(n) > 1
