-- uses: daily_returns, ticker_mentions, company_sentiment_daily
WITH volume AS (
    SELECT symbol, date, count(*) AS mentions
    FROM ticker_mentions
    ASOF JOIN daily_returns ON symbol = ticker AND news_date <= date
    GROUP BY symbol, date
),
tone AS (
    SELECT symbol, date, sum(articles) AS scored, sum(positive) AS good, sum(negative) AS bad
    FROM company_sentiment_daily
    ASOF JOIN daily_returns ON symbol = ticker AND news_date <= date
    GROUP BY symbol, date
)
SELECT
    symbol, date, sector, price, daily_return,
    coalesce(mentions, 0) AS mentions,
    coalesce(scored, 0)::BIGINT AS scored_articles,
    coalesce(good, 0)::BIGINT AS positive,
    coalesce(bad, 0)::BIGINT AS negative,
    (good - bad) / scored AS net_sentiment
FROM daily_returns
LEFT JOIN listings USING (symbol)
LEFT JOIN volume USING (symbol, date)
LEFT JOIN tone USING (symbol, date)
