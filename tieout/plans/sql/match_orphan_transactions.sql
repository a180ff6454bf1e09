-- uses: audit_loaded_transactions, upsert_custodian_transactions
WITH matches AS (
    SELECT transaction_id, 1 AS rule_no, c.transaction_guid AS guid
    FROM audit_loaded_transactions o JOIN upsert_custodian_transactions c USING (transaction_guid)
    UNION
    SELECT transaction_id, 2, c.transaction_guid
    FROM (SELECT transaction_id, unnest([transaction_guid, origin_id]) AS spelling FROM audit_loaded_transactions)
    JOIN upsert_custodian_transactions c ON lower(trim(c.transaction_guid, ' ')) = lower(trim(spelling, ' '))
    UNION
    SELECT transaction_id, 3, c.transaction_guid
    FROM audit_loaded_transactions o
    JOIN upsert_custodian_transactions c
      ON account_code = custodian_account_id AND security_id1 = if(security_id = 'USD', 'CASH-ID', security_id)
     AND c.trade_date = o.trade_date AND abs(c.amount) = abs(o.amount)
), best AS (
    SELECT * FROM matches QUALIFY rule_no = min(rule_no) OVER (PARTITION BY transaction_id)
)
SELECT transaction_id, coalesce(['other_day', 'spelling', 'same_trade'][min(rule_no)], 'none') AS match_rule,
       min(guid) AS matched_guid, count(guid) AS candidates
FROM audit_loaded_transactions LEFT JOIN best USING (transaction_id)
GROUP BY transaction_id
