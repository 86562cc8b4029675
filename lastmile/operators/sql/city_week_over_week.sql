-- Each city's volume and conversion in 24-30 November 2026 against 17-23 November.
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
sums AS (
    SELECT destination_city,
           CAST(coalesce(sum(CASE WHEN reporting_date BETWEEN 20261124 AND 20261130 THEN PHin END), 0) AS BIGINT) AS cur_volume,
           CAST(coalesce(sum(CASE WHEN reporting_date BETWEEN 20261117 AND 20261123 THEN PHin END), 0) AS BIGINT) AS prev_volume,
           CAST(coalesce(sum(CASE WHEN reporting_date BETWEEN 20261124 AND 20261130 THEN conv_num END), 0) AS BIGINT) AS cur_conv,
           CAST(coalesce(sum(CASE WHEN reporting_date BETWEEN 20261117 AND 20261123 THEN conv_num END), 0) AS BIGINT) AS prev_conv
    FROM clean
    WHERE destination_city IS NOT NULL AND reporting_date BETWEEN 20261117 AND 20261130
    GROUP BY destination_city
)
SELECT destination_city AS city, cur_volume, prev_volume, cur_volume - prev_volume AS volume_change,
       CASE WHEN cur_volume > 0 THEN round_even(CAST(cur_conv AS DOUBLE) / cur_volume * 100 * 100, 0) / 100 ELSE 0.0 END AS cur_conv_pct, CASE WHEN prev_volume > 0 THEN round_even(CAST(prev_conv AS DOUBLE) / prev_volume * 100 * 100, 0) / 100 ELSE 0.0 END AS prev_conv_pct,
       (CASE WHEN cur_volume > 0 THEN round_even(CAST(cur_conv AS DOUBLE) / cur_volume * 100 * 100, 0) / 100 ELSE 0.0 END) - (CASE WHEN prev_volume > 0 THEN round_even(CAST(prev_conv AS DOUBLE) / prev_volume * 100 * 100, 0) / 100 ELSE 0.0 END) AS conv_change
FROM sums
