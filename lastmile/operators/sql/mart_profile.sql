-- One-row profile of the stored mart.
SELECT count(*) AS row_count, count(DISTINCT seller_type) AS seller_count, count(DISTINCT destination_city) AS city_count,
       min(reporting_date) AS first_day, max(reporting_date) AS last_day
FROM mart_history
