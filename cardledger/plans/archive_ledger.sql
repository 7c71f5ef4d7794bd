-- Activity from before 2023 that was billed or paid, per known member.
WITH archived AS (
    SELECT member_no, 1 AS charges, 0 AS payments, COALESCE(charge_amt, 0) AS amt
    FROM card_charge WHERE statement_no IS NOT NULL AND charge_dt < TIMESTAMP '2023-01-01'
    UNION ALL
    SELECT member_no, 0, 1, -COALESCE(payment_amt, 0) FROM card_payment WHERE payment_dt < TIMESTAMP '2023-01-01'
)
SELECT member_no, CAST(SUM(charges) AS BIGINT) AS archived_charges, CAST(SUM(payments) AS BIGINT) AS archived_payments,
       SUM(amt) AS opening_balance
FROM archived WHERE member_no IN (SELECT member_no FROM card_member)
GROUP BY member_no
