-- Cities per (metric, grade) of the KPI grades.
WITH overview AS (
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
               CAST(sum(PHin) AS BIGINT) AS PHin, CAST(sum(conv_num) AS BIGINT) AS conv_num,
               CAST(sum(zero_attempt_num) AS BIGINT) AS zero_attempt_num,
               CAST(sum(First_attempt_delivered) AS BIGINT) AS fad, CAST(sum(fac_deno) AS BIGINT) AS fac_deno,
               CAST(sum(Breach_Num) AS BIGINT) AS bn, CAST(sum(Breach_Den) AS BIGINT) AS bd,
               CAST(coalesce(sum(CASE WHEN payment_norm = 'COD' THEN PHin END), 0) AS BIGINT) AS cod_vol,
               CAST(coalesce(sum(CASE WHEN payment_norm = 'COD' THEN conv_num END), 0) AS BIGINT) AS cod_conv,
               CAST(coalesce(sum(CASE WHEN payment_norm = 'Prepaid' THEN PHin END), 0) AS BIGINT) AS pp_vol,
               CAST(coalesce(sum(CASE WHEN payment_norm = 'Prepaid' THEN conv_num END), 0) AS BIGINT) AS pp_conv
        FROM clean
        WHERE destination_city IS NOT NULL
        GROUP BY destination_city
    )
    SELECT destination_city AS city, PHin AS volume,
           CASE WHEN bd > 0 THEN round_even(CAST(bn AS DOUBLE) / bd * 100 * 100, 0) / 100 ELSE 0.0 END AS breach_pct, CASE WHEN fac_deno > 0 THEN round_even(CAST(fad AS DOUBLE) / fac_deno * 100 * 100, 0) / 100 ELSE 0.0 END AS fac_pct,
           CASE WHEN PHin > 0 THEN round_even(CAST(zero_attempt_num AS DOUBLE) / PHin * 100 * 100, 0) / 100 ELSE 0.0 END AS zrto_pct, CASE WHEN PHin > 0 THEN round_even(CAST(conv_num AS DOUBLE) / PHin * 100 * 100, 0) / 100 ELSE 0.0 END AS conv_pct,
           CASE WHEN cod_vol > 0 THEN round_even(CAST(cod_conv AS DOUBLE) / cod_vol * 100 * 100, 0) / 100 ELSE 0.0 END AS cod_conv_pct, CASE WHEN pp_vol > 0 THEN round_even(CAST(pp_conv AS DOUBLE) / pp_vol * 100 * 100, 0) / 100 ELSE 0.0 END AS prepaid_conv_pct,
           CASE WHEN PHin > 0 THEN round_even(CAST(cod_vol AS DOUBLE) / PHin * 100 * 100, 0) / 100 ELSE 0.0 END AS cod_share_pct, CASE WHEN PHin > 0 THEN round_even(CAST(pp_vol AS DOUBLE) / PHin * 100 * 100, 0) / 100 ELSE 0.0 END AS prepaid_share_pct
    FROM sums
),
grades AS (
    SELECT city,
           CASE WHEN volume > 0 THEN 'active' ELSE 'neutral' END AS volume_grade,
           CASE WHEN breach_pct IS NULL OR breach_pct = 0 THEN 'neutral' WHEN breach_pct <= 5 THEN 'good' WHEN breach_pct <= 10 THEN 'warn' ELSE 'bad' END AS breach_grade,
           CASE WHEN zrto_pct IS NULL OR zrto_pct = 0 THEN 'neutral' WHEN zrto_pct <= 1.5 THEN 'good' WHEN zrto_pct <= 3 THEN 'warn' ELSE 'bad' END AS zrto_grade,
           CASE WHEN fac_pct IS NULL OR fac_pct = 0 THEN 'neutral' WHEN fac_pct >= 70 THEN 'good' WHEN fac_pct >= 50 THEN 'warn' ELSE 'bad' END AS fac_grade,
           CASE WHEN conv_pct IS NULL OR conv_pct = 0 THEN 'neutral' WHEN conv_pct >= 70 THEN 'good' WHEN conv_pct >= 50 THEN 'warn' ELSE 'bad' END AS conv_grade,
           CASE WHEN cod_conv_pct IS NULL OR cod_conv_pct = 0 THEN 'neutral' WHEN cod_conv_pct >= 70 THEN 'good' WHEN cod_conv_pct >= 50 THEN 'warn' ELSE 'bad' END AS cod_conv_grade,
           CASE WHEN prepaid_conv_pct IS NULL OR prepaid_conv_pct = 0 THEN 'neutral' WHEN prepaid_conv_pct >= 70 THEN 'good' WHEN prepaid_conv_pct >= 50 THEN 'warn' ELSE 'bad' END AS prepaid_conv_grade
    FROM overview
),
pairs AS (
    SELECT 'volume' AS metric, volume_grade AS grade FROM grades
    UNION ALL
    SELECT 'breach' AS metric, breach_grade AS grade FROM grades
    UNION ALL
    SELECT 'zrto' AS metric, zrto_grade AS grade FROM grades
    UNION ALL
    SELECT 'fac' AS metric, fac_grade AS grade FROM grades
    UNION ALL
    SELECT 'conv' AS metric, conv_grade AS grade FROM grades
    UNION ALL
    SELECT 'cod_conv' AS metric, cod_conv_grade AS grade FROM grades
    UNION ALL
    SELECT 'prepaid_conv' AS metric, prepaid_conv_grade AS grade FROM grades
)
SELECT metric, grade, count(*) AS cities FROM pairs GROUP BY metric, grade
