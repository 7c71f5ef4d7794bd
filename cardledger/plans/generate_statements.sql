-- Statements dated 2025-01-31 for known members whose unbilled charges, rounded
-- to cents, total more than 0; numbered after the largest existing number.
WITH t AS (
    SELECT member_no, ROUND(SUM(charge_amt), 2) AS amt
    FROM card_charge
    WHERE statement_no IS NULL AND member_no IN (SELECT member_no FROM card_member)
    GROUP BY member_no
)
SELECT (SELECT COALESCE(MAX(statement_no), 0) FROM card_statement)
           + ROW_NUMBER() OVER (ORDER BY member_no) AS statement_no,
       member_no,
       TIMESTAMP '2025-01-31 00:00:00' AS statement_dt,
       TIMESTAMP '2025-03-02 00:00:00' AS due_dt,
       CAST(amt AS DECIMAL(19, 4)) AS statement_amt,
       'MTH' AS statement_code
FROM t WHERE amt > 0
