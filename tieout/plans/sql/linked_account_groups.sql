WITH RECURSIVE legs AS (
    SELECT DISTINCT transfer_ref, custodian_account_id AS account_id
    FROM book_transactions
    WHERE is_cancelled = 'f' AND transfer_ref IS NOT NULL AND custodian_account_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.account_id, b.account_id AS neighbour FROM legs a JOIN legs b USING (transfer_ref)
), reached AS (
    SELECT account_id, account_id AS member FROM legs
    UNION
    SELECT reached.account_id, neighbour FROM reached JOIN links ON member = links.account_id
)
SELECT account_id, min(member) AS group_id, count(DISTINCT member) AS group_size FROM reached GROUP BY ALL
