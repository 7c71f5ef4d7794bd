-- Four consistency counts with one message each, then their total.
WITH c AS (SELECT member_no, SUM(charge_amt) AS s FROM card_charge GROUP BY member_no),
     p AS (SELECT member_no, SUM(payment_amt) AS s FROM card_payment GROUP BY member_no),
     counts AS (
    SELECT 1 AS step, COUNT(*) AS n FROM card_member m
      LEFT JOIN c ON m.member_no = c.member_no LEFT JOIN p ON m.member_no = p.member_no
      WHERE m.curr_balance <> COALESCE(c.s, 0) - COALESCE(p.s, 0)
    UNION ALL
    SELECT 2, COUNT(*) FROM card_charge x LEFT JOIN card_member m ON x.member_no = m.member_no
      WHERE m.member_no IS NULL
    UNION ALL
    SELECT 3, COUNT(*) FROM card_payment x LEFT JOIN card_member m ON x.member_no = m.member_no
      WHERE m.member_no IS NULL
    UNION ALL
    SELECT 4, COUNT(*) FROM card_statement x LEFT JOIN card_member m ON x.member_no = m.member_no
      WHERE m.member_no IS NULL
),
all_steps AS (SELECT step, n FROM counts UNION ALL SELECT 5, SUM(n) FROM counts)
SELECT CAST(step AS INTEGER) AS step, CAST(n AS BIGINT) AS n,
       CASE
         WHEN step = 1 AND n > 0 THEN 'Balance inconsistency found for ' || n || ' members.'
         WHEN step = 1 THEN 'No balance inconsistencies found.'
         WHEN step = 5 AND n > 0 THEN 'Data consistency check completed with ' || n || ' inconsistencies found.'
         WHEN step = 5 THEN 'Data consistency check completed successfully. No inconsistencies found.'
         WHEN n > 0 THEN 'Orphaned records found in ' || CASE step WHEN 2 THEN 'charge' WHEN 3 THEN 'payment' ELSE 'statement' END || ' table: ' || n
         ELSE 'No orphaned records found in ' || CASE step WHEN 2 THEN 'charge' WHEN 3 THEN 'payment' ELSE 'statement' END || ' table.'
       END AS message
FROM all_steps
ORDER BY step
