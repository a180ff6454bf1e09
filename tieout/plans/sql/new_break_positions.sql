-- uses: break_delta
SELECT l.* EXCLUDE (snapshot_date), strftime(snapshot_date, '%Y%m%d') AS source
FROM lots_without_nan l
SEMI JOIN (SELECT * FROM break_delta WHERE movement = 'new') b
  ON l.account_code IS NOT DISTINCT FROM b.account_id
 AND l.security_id IS NOT DISTINCT FROM if(b.security_id = 'USD', 'CASH-ID', b.security_id)
WHERE snapshot_date >= DATE '2025-03-19'
