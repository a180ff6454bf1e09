SELECT account_code AS account_id, account_name, custodian_name AS custodian, client_id, household_id
FROM (SELECT * FROM custodian_accounts QUALIFY snapshot_date = max(snapshot_date) OVER ())
LEFT JOIN (SELECT * FROM custodian_clients QUALIFY snapshot_date = max(snapshot_date) OVER ())
  ON client_code IS NOT DISTINCT FROM client_id
