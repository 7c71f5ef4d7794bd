-- Statements whose member is NULL or unknown.
SELECT s.* FROM card_statement s LEFT JOIN card_member m ON s.member_no = m.member_no
WHERE m.member_no IS NULL
