WITH RECURSIVE edges AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS other FROM ${links}
), reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM ${returns}
    UNION
    SELECT symbol, other FROM reach JOIN edges ON one = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
