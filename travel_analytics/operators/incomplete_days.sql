-- Route-days without exactly five clean rows (over `daily`).
SELECT route_id, date, day, records, 5 - records AS gap FROM daily WHERE records <> 5
