-- The cost at each of a run's retailers of the terms that all of them price.
-- Uses: unit_prices
WITH lowest AS (
    SELECT run_id, site, term, min(price_per_kg) AS price FROM unit_prices WHERE price_per_kg IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, term) = count(DISTINCT site) OVER (PARTITION BY run_id) AS shared
    FROM lowest
), costs AS (
    SELECT run_id, site, count(*) AS priced_terms, count(*) FILTER (shared) AS basket_terms,
        (sum(price) FILTER (shared))::DECIMAL(26, 2) AS basket_cost
    FROM marked GROUP BY run_id, site
)
SELECT *, if(basket_terms > 0, rank() OVER (PARTITION BY run_id ORDER BY basket_cost), NULL)::INTEGER AS cost_rank
FROM costs
