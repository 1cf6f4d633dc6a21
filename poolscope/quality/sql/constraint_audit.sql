WITH records AS (SELECT DISTINCT * FROM {{active_pairs}}),
disputed AS (
    SELECT DISTINCT mint FROM {{token_sightings}} ANTI JOIN tokens USING (mint)
    GROUP BY snapshot_id, mint HAVING count(DISTINCT symbol) > 1
), repeated AS (SELECT address FROM records GROUP BY snapshot_id, address HAVING count(*) > 1),
counts AS (
    SELECT
        count(*) - count(COLUMNS('(mint_.)')) AS 'tokens not_null:\1',
        (SELECT count(mint) FROM disputed) AS "tokens unique:mint",
        count(*) - count(COLUMNS('(address|name|bin_step|base_fee_percentage|hide|is_blacklisted)'))
            AS 'pairs not_null:\1',
        (SELECT count(address) FROM repeated) AS "pairs unique:address",
        count(mint_x) FILTER (mint_x NOT IN (SELECT mint FROM tokens)) AS "pairs foreign_key:mint_x",
        count(mint_y) FILTER (mint_y NOT IN (SELECT mint FROM tokens)) AS "pairs foreign_key:mint_y",
        count(*) - count(COLUMNS('(current_price|liquidity|cumulative_trade_volume)'))
            AS 'pair_history not_null:\1',
        count(address) FILTER (address NOT IN (SELECT pair_address FROM pairs))
            AS "pair_history foreign_key:address"
    FROM records
)
SELECT split_part(name, ' ', 1) AS table_name, split_part(name, ' ', 2) AS rule, value AS violations
FROM (UNPIVOT counts ON COLUMNS(*))
