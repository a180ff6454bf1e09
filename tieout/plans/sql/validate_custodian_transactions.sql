WITH typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(trade_date, ' '), '\d{4}-\d\d-\d\d|\d{8}') AND trim(trade_date, ' ') NOT LIKE '0000%'
                THEN try_strptime(replace(trim(trade_date, ' '), '-', ''), '%Y%m%d')::DATE END AS read_date,
           CASE WHEN regexp_full_match(quantity, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(quantity AS DOUBLE) END AS read_quantity,
           CASE WHEN regexp_full_match(amount, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(amount AS DOUBLE) END AS read_amount
    FROM custodian_transactions
)
SELECT snapshot_date, transaction_guid, account_code, security_id1, transaction_code,
       read_date AS trade_date, read_quantity AS quantity, read_amount AS amount, posted_at,
       CASE WHEN coalesce(transaction_guid, '') = '' THEN 'no_guid'
            WHEN coalesce(account_code, '') = '' THEN 'no_account'
            WHEN read_date IS NULL THEN 'bad_date'
            WHEN read_quantity IS NULL THEN 'bad_quantity'
            WHEN read_amount IS NULL AND trim(typed.amount, ' ') <> '' THEN 'bad_amount' END AS problem
FROM typed
