-- Distinct charging members per member region (NULL when unknown) and month.
SELECT m.region_no, strftime(c.charge_dt, '%Y-%m') AS month, COUNT(DISTINCT c.member_no) AS active_members
FROM card_charge c LEFT JOIN card_member m ON c.member_no = m.member_no
WHERE c.member_no IS NOT NULL AND c.charge_dt IS NOT NULL
GROUP BY 1, 2
