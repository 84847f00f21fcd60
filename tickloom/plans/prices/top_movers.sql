-- uses: daily_returns
SELECT
    date,
    if(daily_return > 0, 'gainer', 'loser') AS side,
    row_number() OVER (
        PARTITION BY date, daily_return > 0 ORDER BY abs(daily_return) DESC, symbol
    )::INTEGER AS place,
    symbol, company_name, sector, daily_return
FROM daily_returns
LEFT JOIN listings USING (symbol)
WHERE daily_return <> 0
QUALIFY place <= 10
