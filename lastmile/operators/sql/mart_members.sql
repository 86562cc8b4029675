-- Distinct non-NULL sellers, cities and days of the stored mart.
SELECT DISTINCT 'seller' AS dimension, seller_type AS value FROM mart_history WHERE seller_type IS NOT NULL
UNION
SELECT DISTINCT 'city', destination_city FROM mart_history WHERE destination_city IS NOT NULL
UNION
SELECT DISTINCT 'date', CAST(reporting_date AS VARCHAR) FROM mart_history WHERE reporting_date IS NOT NULL
