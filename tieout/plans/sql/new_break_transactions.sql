-- uses: break_delta
SELECT t.* EXCLUDE (snapshot_date), strftime(snapshot_date, '%Y%m%d') AS source
FROM custodian_transactions t
SEMI JOIN (SELECT * FROM break_delta WHERE movement = 'new') b
  ON t.account_code IS NOT DISTINCT FROM b.account_id
 AND t.security_id1 IS NOT DISTINCT FROM if(b.security_id = 'USD', 'CASH-ID', b.security_id)
WHERE snapshot_date >= DATE '2025-03-19'
