-- Trailing 30-day volume and conversion per city and day present.
WITH clean AS (
    SELECT reporting_date, destination_city, seller_type, payment_type,
           coalesce(PHin, 0) AS PHin,
           coalesce(conv_num, 0) AS conv_num,
           coalesce(zero_attempt_num, 0) AS zero_attempt_num,
           coalesce(fm_created, 0) AS fm_created,
           coalesce(fm_picked, 0) AS fm_picked,
           coalesce(fm_d0_picked, 0) AS fm_d0_picked,
           coalesce(DHin, 0) AS DHin,
           coalesce(D0_OFD, 0) AS D0_OFD,
           coalesce(First_attempt_delivered, 0) AS First_attempt_delivered,
           coalesce(fac_deno, 0) AS fac_deno,
           coalesce(total_delivered_attempts, 0) AS total_delivered_attempts,
           coalesce(total_attempts, 0) AS total_attempts,
           coalesce(rfr_num, 0) AS rfr_num,
           coalesce(rfr_deno, 0) AS rfr_deno,
           coalesce(Breach_Num, 0) AS Breach_Num,
           coalesce(Breach_Den, 0) AS Breach_Den,
           coalesce(breach_plus1_num, 0) AS breach_plus1_num,
           CASE upper(regexp_replace(payment_type, '^\s+|\s+$', '', 'g'))
                WHEN 'COD' THEN 'COD' WHEN 'PREPAID' THEN 'Prepaid' END AS payment_norm
    FROM mart_history
),
daily AS (
    SELECT destination_city, reporting_date, CAST(sum(PHin) AS BIGINT) AS v, CAST(sum(conv_num) AS BIGINT) AS c,
           CAST(strptime(CAST(reporting_date AS VARCHAR), '%Y%m%d') AS DATE) AS d
    FROM clean WHERE destination_city IS NOT NULL
    GROUP BY destination_city, reporting_date
)
SELECT a.destination_city AS city, a.reporting_date, CAST(sum(b.v) AS BIGINT) AS volume_30d,
       CASE WHEN sum(b.v) > 0 THEN round_even(CAST(sum(b.c) AS DOUBLE) / sum(b.v) * 100 * 100, 0) / 100 ELSE 0.0 END AS conv_pct_30d
FROM daily a JOIN daily b ON a.destination_city = b.destination_city AND b.d BETWEEN a.d - 29 AND a.d
GROUP BY a.destination_city, a.reporting_date
