-- Charges numbered at most 100000 (a NULL number is kept).
SELECT * FROM card_charge WHERE charge_no IS NULL OR charge_no <= 100000
