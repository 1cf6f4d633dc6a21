WITH RECURSIVE states AS (
    SELECT * FROM pair_history
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY created_at DESC, snapshot_id DESC) = 1
), links AS (
    SELECT pair_id, liquidity, unnest([mint_x_id, mint_y_id]) AS source,
        unnest([mint_y_id, mint_x_id]) AS target, unnest([1 / price, price]) AS rate
    FROM states JOIN pairs ON id = pair_id
    WHERE price > 0 AND liquidity > 0 AND mint_x_id != mint_y_id
        AND mint_x_id IN (SELECT id FROM tokens) AND mint_y_id IN (SELECT id FROM tokens)
), priced(token_id, hops, via_pair_id, hub_price) USING KEY (token_id) AS (
    (SELECT source, 0, NULL::BIGINT, 1::DOUBLE FROM links GROUP BY source ORDER BY count(*) DESC, source LIMIT 1)
    UNION ALL
    SELECT target, hops + 1, pair_id, hub_price * rate FROM priced JOIN links ON source = token_id
    WHERE target NOT IN (SELECT token_id FROM recurring.priced)
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY liquidity DESC, pair_id) = 1
)
SELECT id AS token_id, hops, via_pair_id, hub_price FROM tokens LEFT JOIN priced ON id = token_id
