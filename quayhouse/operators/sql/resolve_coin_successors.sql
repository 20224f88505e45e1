-- Walks backwards from the ends of the chains, so a cycle is never entered.
WITH RECURSIVE ended AS (
    SELECT
        id,
        CASE WHEN successor_id IS NULL THEN 'resolved' ELSE 'unlisted' END AS outcome,
        coalesce(successor_id, id) AS final_id,
        CAST(successor_id IS NOT NULL AS BIGINT) AS hops
    FROM coins
    WHERE successor_id IS NULL OR successor_id NOT IN (SELECT id FROM coins)
    UNION ALL
    SELECT coins.id, outcome, final_id, hops + 1
    FROM ended
    JOIN coins ON coins.successor_id = ended.id
)
SELECT coins.id, coalesce(outcome, 'cycle') AS outcome, final_id, hops, price AS final_price
FROM coins
LEFT JOIN ended ON ended.id = coins.id
LEFT JOIN stored_ticks ON stored_ticks.id = final_id
