-- Growth of each category's monthly total over the immediately preceding month.
WITH m AS (
    SELECT c.category_no, strftime(c.charge_dt, '%Y-%m') AS month, SUM(c.charge_amt) AS total_charges
    FROM card_charge c JOIN card_category cat ON c.category_no = cat.category_no
    WHERE c.charge_dt IS NOT NULL GROUP BY 1, 2
)
SELECT m.category_no, m.month, m.total_charges, prev.total_charges AS prev_total,
       CAST(m.total_charges - prev.total_charges AS DOUBLE) / CAST(NULLIF(prev.total_charges, 0) AS DOUBLE) AS growth
FROM m LEFT JOIN m AS prev
  ON prev.category_no = m.category_no
 AND strftime(strptime(m.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m') = prev.month
