-- Charges per (provider number, category number), names looked up.
SELECT c.provider_no, pr.provider_name, c.category_no, cat.category_desc,
       COUNT(*) AS charge_count, SUM(c.charge_amt) AS total_charges, AVG(c.charge_amt) AS avg_charge_amt
FROM card_charge c
LEFT JOIN card_provider pr ON c.provider_no = pr.provider_no
LEFT JOIN card_category cat ON c.category_no = cat.category_no
GROUP BY c.provider_no, pr.provider_name, c.category_no, cat.category_desc
