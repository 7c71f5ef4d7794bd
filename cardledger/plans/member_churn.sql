-- Members per (region, corporation); churned when the last charge is before 2024-05-01.
WITH last AS (SELECT member_no, MAX(charge_dt) AS last_dt FROM card_charge
              WHERE charge_dt < TIMESTAMP '2024-11-16 00:00:00' GROUP BY member_no)
SELECT m.region_no, m.corp_no, COUNT(*) AS member_count,
       COUNT(*) FILTER (WHERE l.last_dt < TIMESTAMP '2024-05-01 00:00:00') AS churned,
       CAST(COUNT(*) FILTER (WHERE l.last_dt < TIMESTAMP '2024-05-01 00:00:00') AS DOUBLE) / COUNT(*) AS churn_rate
FROM card_member m LEFT JOIN last l ON m.member_no = l.member_no
GROUP BY m.region_no, m.corp_no
