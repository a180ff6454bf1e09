-- uses: unit_gaps, account_households
WITH gaps AS (SELECT * FROM unit_gaps JOIN account_households USING (account_id))
SELECT household_id, security_id, o.account_id AS over_account, u.account_id AS under_account,
       o.surplus::VARCHAR::DOUBLE AS over_units, u.surplus::VARCHAR::DOUBLE AS under_units
FROM gaps o JOIN gaps u USING (household_id, security_id)
WHERE o.surplus > 0 AND u.surplus < 0 AND abs(o.surplus + u.surplus) < 0.10
