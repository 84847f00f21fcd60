-- uses: daily_returns
WITH listed AS (
    SELECT peer_group, symbol, date, daily_return
    FROM daily_returns
    JOIN listings USING (symbol)
    WHERE daily_return IS NOT NULL
)
SELECT
    a.symbol AS symbol_a,
    b.symbol AS symbol_b,
    peer_group,
    count(*)::INTEGER AS shared_days,
    CASE WHEN count(DISTINCT a.daily_return) > 1 AND count(DISTINCT b.daily_return) > 1
        THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM listed AS a
JOIN listed AS b USING (peer_group, date)
WHERE a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, peer_group
HAVING count(*) >= 20
