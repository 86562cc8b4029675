-- Volume and rates per destination city and day.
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
    SELECT destination_city, reporting_date,
           CAST(sum(PHin) AS BIGINT) AS PHin, CAST(sum(conv_num) AS BIGINT) AS conv_num,
           CAST(sum(zero_attempt_num) AS BIGINT) AS zero_attempt_num,
           CAST(sum(First_attempt_delivered) AS BIGINT) AS fad, CAST(sum(fac_deno) AS BIGINT) AS fac_deno,
           CAST(sum(Breach_Num) AS BIGINT) AS bn, CAST(sum(Breach_Den) AS BIGINT) AS bd
    FROM clean
    WHERE destination_city IS NOT NULL
    GROUP BY destination_city, reporting_date
)
SELECT destination_city AS city, reporting_date, PHin AS volume,
       CASE WHEN bd > 0 THEN round_even(CAST(bn AS DOUBLE) / bd * 100 * 100, 0) / 100 ELSE 0.0 END AS breach_pct, CASE WHEN fac_deno > 0 THEN round_even(CAST(fad AS DOUBLE) / fac_deno * 100 * 100, 0) / 100 ELSE 0.0 END AS fac_pct,
       CASE WHEN PHin > 0 THEN round_even(CAST(zero_attempt_num AS DOUBLE) / PHin * 100 * 100, 0) / 100 ELSE 0.0 END AS zrto_pct, CASE WHEN PHin > 0 THEN round_even(CAST(conv_num AS DOUBLE) / PHin * 100 * 100, 0) / 100 ELSE 0.0 END AS conv_pct
FROM sums
