WITH days AS (
    SELECT snapshot_date, row_number() OVER by_day AS day_no, lead(snapshot_date) OVER by_day AS next_day
    FROM (SELECT DISTINCT snapshot_date FROM custodian_securities)
    WINDOW by_day AS (ORDER BY snapshot_date)
), records AS (
    SELECT *
    FROM custodian_securities JOIN days USING (snapshot_date)
    WHERE security_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY security_id, snapshot_date ORDER BY security_name NULLS LAST, symbol NULLS LAST, security_type_code NULLS LAST
    ) = 1
)
SELECT security_id, min(snapshot_date) AS valid_from, last(next_day ORDER BY day_no) AS valid_to,
       security_name, symbol, security_type_code
FROM (
    SELECT *, day_no - row_number() OVER (PARTITION BY security_id, security_name, symbol, security_type_code ORDER BY day_no) AS run
    FROM records
)
GROUP BY security_id, security_name, symbol, security_type_code, run
