-- Stored mart rows breaking numerator-not-above-denominator rules or holding negative counts.
SELECT reporting_date, destination_city, seller_type, payment_type, 'conv_num<=PHin' AS rule, conv_num AS numerator, PHin AS denominator FROM mart_history WHERE conv_num > PHin
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'zero_attempt_num<=PHin' AS rule, zero_attempt_num AS numerator, PHin AS denominator FROM mart_history WHERE zero_attempt_num > PHin
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'fm_picked<=fm_created' AS rule, fm_picked AS numerator, fm_created AS denominator FROM mart_history WHERE fm_picked > fm_created
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'fm_d0_picked<=fm_picked' AS rule, fm_d0_picked AS numerator, fm_picked AS denominator FROM mart_history WHERE fm_d0_picked > fm_picked
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'D0_OFD<=DHin' AS rule, D0_OFD AS numerator, DHin AS denominator FROM mart_history WHERE D0_OFD > DHin
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'First_attempt_delivered<=fac_deno' AS rule, First_attempt_delivered AS numerator, fac_deno AS denominator FROM mart_history WHERE First_attempt_delivered > fac_deno
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'total_delivered_attempts<=total_attempts' AS rule, total_delivered_attempts AS numerator, total_attempts AS denominator FROM mart_history WHERE total_delivered_attempts > total_attempts
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'rfr_num<=rfr_deno' AS rule, rfr_num AS numerator, rfr_deno AS denominator FROM mart_history WHERE rfr_num > rfr_deno
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'Breach_Num<=Breach_Den' AS rule, Breach_Num AS numerator, Breach_Den AS denominator FROM mart_history WHERE Breach_Num > Breach_Den
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'breach_plus1_num<=Breach_Num' AS rule, breach_plus1_num AS numerator, Breach_Num AS denominator FROM mart_history WHERE breach_plus1_num > Breach_Num
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'PHin>=0', PHin, CAST(0 AS BIGINT) FROM mart_history WHERE PHin < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'conv_num>=0', conv_num, CAST(0 AS BIGINT) FROM mart_history WHERE conv_num < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'zero_attempt_num>=0', zero_attempt_num, CAST(0 AS BIGINT) FROM mart_history WHERE zero_attempt_num < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'fm_created>=0', fm_created, CAST(0 AS BIGINT) FROM mart_history WHERE fm_created < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'fm_picked>=0', fm_picked, CAST(0 AS BIGINT) FROM mart_history WHERE fm_picked < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'fm_d0_picked>=0', fm_d0_picked, CAST(0 AS BIGINT) FROM mart_history WHERE fm_d0_picked < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'DHin>=0', DHin, CAST(0 AS BIGINT) FROM mart_history WHERE DHin < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'D0_OFD>=0', D0_OFD, CAST(0 AS BIGINT) FROM mart_history WHERE D0_OFD < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'First_attempt_delivered>=0', First_attempt_delivered, CAST(0 AS BIGINT) FROM mart_history WHERE First_attempt_delivered < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'fac_deno>=0', fac_deno, CAST(0 AS BIGINT) FROM mart_history WHERE fac_deno < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'total_delivered_attempts>=0', total_delivered_attempts, CAST(0 AS BIGINT) FROM mart_history WHERE total_delivered_attempts < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'total_attempts>=0', total_attempts, CAST(0 AS BIGINT) FROM mart_history WHERE total_attempts < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'rfr_num>=0', rfr_num, CAST(0 AS BIGINT) FROM mart_history WHERE rfr_num < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'rfr_deno>=0', rfr_deno, CAST(0 AS BIGINT) FROM mart_history WHERE rfr_deno < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'Breach_Num>=0', Breach_Num, CAST(0 AS BIGINT) FROM mart_history WHERE Breach_Num < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'Breach_Den>=0', Breach_Den, CAST(0 AS BIGINT) FROM mart_history WHERE Breach_Den < 0
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type, 'breach_plus1_num>=0', breach_plus1_num, CAST(0 AS BIGINT) FROM mart_history WHERE breach_plus1_num < 0
