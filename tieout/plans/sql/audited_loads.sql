-- uses: book_transactions_without_nan
SELECT *, left(origin_id, greatest(length(origin_id) - 2, 0)) AS transaction_guid
FROM book_transactions_without_nan
WHERE load_date IS NOT NULL AND contains(load_file, 'transactions') AND contains(load_file, '.csv')
  AND ends_with(custodian_account_id, 'benchmark') IS NOT TRUE
