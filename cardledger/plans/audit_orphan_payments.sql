-- Payments whose member is NULL or unknown.
SELECT p.* FROM card_payment p LEFT JOIN card_member m ON p.member_no = m.member_no
WHERE m.member_no IS NULL
