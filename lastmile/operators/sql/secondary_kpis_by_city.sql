-- Per city: rates of the stored but unreported measures.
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
           CAST(sum(fm_created) AS BIGINT) AS fm_created,
           CAST(sum(fm_picked) AS BIGINT) AS fm_picked,
           CAST(sum(fm_d0_picked) AS BIGINT) AS fm_d0_picked,
           CAST(sum(DHin) AS BIGINT) AS DHin,
           CAST(sum(D0_OFD) AS BIGINT) AS D0_OFD,
           CAST(sum(total_delivered_attempts) AS BIGINT) AS total_delivered_attempts,
           CAST(sum(total_attempts) AS BIGINT) AS total_attempts,
           CAST(sum(rfr_num) AS BIGINT) AS rfr_num,
           CAST(sum(rfr_deno) AS BIGINT) AS rfr_deno,
           CAST(sum(breach_plus1_num) AS BIGINT) AS breach_plus1_num,
           CAST(sum(Breach_Den) AS BIGINT) AS Breach_Den
    FROM clean
    WHERE destination_city IS NOT NULL
    GROUP BY destination_city
)
SELECT destination_city AS city, DHin AS hub_volume, total_attempts AS attempts,
       CASE WHEN fm_created > 0 THEN round_even(CAST(fm_picked AS DOUBLE) / fm_created * 100 * 100, 0) / 100 ELSE 0.0 END AS pickup_pct,
       CASE WHEN fm_created > 0 THEN round_even(CAST(fm_d0_picked AS DOUBLE) / fm_created * 100 * 100, 0) / 100 ELSE 0.0 END AS d0_pickup_pct,
       CASE WHEN DHin > 0 THEN round_even(CAST(D0_OFD AS DOUBLE) / DHin * 100 * 100, 0) / 100 ELSE 0.0 END AS d0_ofd_pct,
       CASE WHEN total_attempts > 0 THEN round_even(CAST(total_delivered_attempts AS DOUBLE) / total_attempts * 100 * 100, 0) / 100 ELSE 0.0 END AS attempt_success_pct,
       CASE WHEN rfr_deno > 0 THEN round_even(CAST(rfr_num AS DOUBLE) / rfr_deno * 100 * 100, 0) / 100 ELSE 0.0 END AS rfr_pct,
       CASE WHEN Breach_Den > 0 THEN round_even(CAST(breach_plus1_num AS DOUBLE) / Breach_Den * 100 * 100, 0) / 100 ELSE 0.0 END AS breach_plus1_pct
FROM sums
