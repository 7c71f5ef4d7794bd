-- Members without the photograph column.
SELECT * EXCLUDE (photograph) FROM card_member
