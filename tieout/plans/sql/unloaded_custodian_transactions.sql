SELECT transaction_guid, min(account_code) AS account_code, min(snapshot_date) AS first_seen, count(*) AS deliveries,
       ((SELECT max(snapshot_date) FROM custodian_transactions) - min(snapshot_date))::INTEGER AS age_days
FROM custodian_transactions
ANTI JOIN (SELECT * FROM book_transactions WHERE is_cancelled = 'f')
  ON transaction_guid = left(origin_id, greatest(length(origin_id) - 2, 0))
WHERE transaction_guid IS NOT NULL
GROUP BY transaction_guid
