-- Charges per known category and calendar month.
SELECT c.category_no, cat.category_desc, strftime(c.charge_dt, '%Y-%m') AS month,
       COUNT(*) AS charge_count, SUM(c.charge_amt) AS total_charges
FROM card_charge c JOIN card_category cat ON c.category_no = cat.category_no
WHERE c.charge_dt IS NOT NULL
GROUP BY 1, 2, 3
