-- Statements per statement month.
SELECT strftime(statement_dt, '%Y-%m') AS month,
       COUNT(*) AS statement_count,
       COUNT(DISTINCT member_no) AS member_count,
       SUM(statement_amt) AS total_amt,
       AVG(statement_amt) AS avg_amt
FROM card_statement
WHERE statement_dt IS NOT NULL
GROUP BY 1
