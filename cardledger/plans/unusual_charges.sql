-- Charges above 10 times the mean of at least 10 positive charges that the member made in the 90 days before.
WITH judged AS (
    SELECT *, COUNT(*) OVER history AS history_count, SUM(charge_amt) OVER history AS history_sum
    FROM card_charge
    WHERE charge_amt > 0 AND member_no IS NOT NULL AND charge_dt IS NOT NULL
    WINDOW history AS (PARTITION BY member_no ORDER BY charge_dt
                       RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND CURRENT ROW EXCLUDE GROUP)
)
SELECT charge_no, member_no, provider_no, charge_dt, charge_amt, history_count,
       CAST(history_sum AS DOUBLE) / history_count AS history_avg
FROM judged
WHERE history_count >= 10 AND charge_amt * history_count > 10 * history_sum
