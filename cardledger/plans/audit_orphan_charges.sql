-- Charges whose member is NULL or unknown.
SELECT c.* FROM card_charge c LEFT JOIN card_member m ON c.member_no = m.member_no
WHERE m.member_no IS NULL
