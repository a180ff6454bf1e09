-- uses: audited_loads
SELECT l.*
FROM audited_loads l
ANTI JOIN custodian_transactions c
  ON l.load_date = c.snapshot_date AND l.transaction_guid IS NOT DISTINCT FROM c.transaction_guid
