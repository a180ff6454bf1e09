-- uses: reconcile_positions
WITH multiples AS (
    SELECT security_id, round_even(ratio * 1000, 0) / 1000 AS split_ratio, account_id, max(units_book) AS units
    FROM (SELECT *, units_custodian / nullif(units_book, 0) AS ratio FROM reconcile_positions)
    WHERE account_id IS NOT NULL AND security_id IS NOT NULL AND NOT units_reconciled
      AND ratio > 0 AND abs(ratio - 1) >= 0.05::DOUBLE
      AND abs(ratio * (price_custodian / nullif(price_book, 0)) - 1) <= 0.01::DOUBLE
    GROUP BY ALL
)
SELECT security_id, split_ratio, count(*) AS accounts, sum(units::DECIMAL(32, 8))::VARCHAR::DOUBLE AS units_book
FROM multiples
GROUP BY ALL
