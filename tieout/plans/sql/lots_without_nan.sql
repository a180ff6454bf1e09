SELECT * REPLACE (
    if(isnan(units), NULL, units) AS units,
    if(isnan(price), NULL, price) AS price,
    if(isnan(mv_local), NULL, mv_local) AS mv_local
)
FROM custodian_lots
