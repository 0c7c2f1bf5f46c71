-- Each site's month against all sites of the same type and cuisine.
-- uses: financial_performance
SELECT restaurant_id, month::DATE AS month, total_revenue AS revenue, net_profit, count(*) OVER peers AS peer_count,
       median(total_revenue::DOUBLE) OVER peers AS peer_median_revenue,
       median(net_profit::DOUBLE) OVER peers AS peer_median_profit,
       rank() OVER (peers ORDER BY net_profit DESC) AS profit_rank
FROM financial_performance JOIN restaurants ON id = restaurant_id
WINDOW peers AS (PARTITION BY month, type, cuisine_type)
