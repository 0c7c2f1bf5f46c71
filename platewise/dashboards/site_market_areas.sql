-- Each site's share among all the sites that it reaches in steps of at most five kilometres.
-- uses: delivered_orders
WITH RECURSIVE sites AS (
    SELECT id, location.lon AS lon, location.lat AS lat FROM restaurants
), neighbours AS (
    SELECT a.id AS here, b.id AS there
    FROM sites a JOIN sites b ON 2 * 6371008.8 * asin(sqrt(least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) <= 5000
), reached (origin, id) AS (
    SELECT id, id FROM sites UNION SELECT origin, there FROM reached JOIN neighbours ON here = id
), members AS (
    SELECT origin AS restaurant_id, min(id) AS market_id,
           (SELECT coalesce(sum(total_amount), 0) FROM delivered_orders WHERE restaurant_id = origin) AS takings
    FROM reached GROUP BY origin
)
SELECT restaurant_id, market_id, count(*) OVER market AS market_sites, takings::DECIMAL(20, 2) AS site_revenue,
       (sum(takings) OVER market)::DECIMAL(20, 2) AS market_revenue,
       100 * takings / nullif(market_revenue, 0) AS market_share_percent
FROM members
WINDOW market AS (PARTITION BY market_id)
