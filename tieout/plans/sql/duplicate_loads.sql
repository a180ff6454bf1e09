SELECT transaction_id, origin_id, custodian_account_id, load_date,
       min(transaction_id) OVER (PARTITION BY origin_id) AS kept_transaction_id,
       count(*) OVER (PARTITION BY origin_id) AS copies
FROM book_transactions
WHERE is_cancelled = 'f' AND origin_id IS NOT NULL
QUALIFY transaction_id <> kept_transaction_id
