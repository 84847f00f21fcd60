-- uses: company_co_mentions
WITH RECURSIVE edges AS (
    SELECT symbol_a AS giver, symbol_b AS receiver, together FROM company_co_mentions
    UNION ALL
    SELECT symbol_b, symbol_a, together FROM company_co_mentions
),
nodes AS (
    SELECT
        giver AS symbol,
        count(*) AS neighbours,
        sum(together)::BIGINT AS strength,
        count(*) OVER () AS n
    FROM edges
    GROUP BY giver
),
scores AS (
    SELECT 0 AS iteration, symbol, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, receiver, 0.15::DOUBLE / n + 0.85 * sum(score * together / strength)
    FROM scores
    JOIN nodes USING (symbol)
    JOIN edges ON giver = symbol
    WHERE iteration < 20
    GROUP BY iteration, receiver, n
)
SELECT symbol, neighbours, strength, score AS centrality
FROM scores
JOIN nodes USING (symbol)
WHERE iteration = 20
