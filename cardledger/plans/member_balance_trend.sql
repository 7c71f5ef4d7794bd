-- Charges, payments and running balance per known member and active month.
WITH moves AS (
    SELECT member_no, strftime(charge_dt, '%Y-%m') AS month, charge_amt AS c, NULL::DECIMAL(19,4) AS p
    FROM card_charge WHERE charge_dt IS NOT NULL
    UNION ALL
    SELECT member_no, strftime(payment_dt, '%Y-%m'), NULL, payment_amt
    FROM card_payment WHERE payment_dt IS NOT NULL
),
monthly AS (
    SELECT member_no, month, COALESCE(SUM(c), 0) AS charges, COALESCE(SUM(p), 0) AS payments
    FROM moves WHERE member_no IN (SELECT member_no FROM card_member)
    GROUP BY member_no, month
)
SELECT member_no, month, charges, payments,
       SUM(charges - payments) OVER (PARTITION BY member_no ORDER BY month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_balance
FROM monthly
