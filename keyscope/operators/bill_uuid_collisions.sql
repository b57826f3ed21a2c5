-- Case-folded bill uuids held by two or more bills.
SELECT lower(bill_uuid) AS uuid, count(*)::BIGINT AS n_bills, count(DISTINCT bill_uuid)::BIGINT AS n_spellings,
       list(bill_id ORDER BY bill_id) AS bill_ids
FROM bills WHERE bill_uuid IS NOT NULL
GROUP BY lower(bill_uuid) HAVING count(*) >= 2
