-- Daily wholesale prices with gaps of up to six days filled.
-- Uses: market_quotes
WITH quoted AS (
    SELECT commodity, make_timestamp(epoch_us(scraped_at))::DATE AS day, count(*) AS n, avg(modal_price) AS price
    FROM market_quotes WHERE status = 'ok' GROUP BY ALL
), days AS (
    SELECT DISTINCT commodity, day + unnest(range(7))::INTEGER AS price_date FROM quoted
)
SELECT commodity, price_date, sum(if(day = price_date, n, 0))::BIGINT AS quotes, arg_max(price, day) AS modal_price,
    avg(price) AS week_mean
FROM days JOIN quoted USING (commodity)
WHERE day BETWEEN price_date - 6 AND price_date
GROUP BY commodity, price_date
