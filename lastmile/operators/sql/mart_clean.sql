-- The stored mart with missing counts zero-filled and the normalised payment label.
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
)
SELECT * FROM clean
