-- Frequent sets of three or more dishes, grown by intersecting the lists of orders that hold them.
-- uses: basket_contents
WITH RECURSIVE singles AS (
    SELECT restaurant_id, site_baskets, dish, list(order_id) AS holders FROM basket_contents GROUP BY ALL
), sets AS (
    SELECT restaurant_id, site_baskets, [dish] AS dishes, holders FROM singles
    UNION ALL
    SELECT sets.restaurant_id, sets.site_baskets, list_append(dishes, dish),
           list_intersect(sets.holders, singles.holders) AS common
    FROM sets JOIN singles ON singles.restaurant_id = sets.restaurant_id AND dish > dishes[-1]
    WHERE len(common) >= 10 AND 50 * len(common) >= sets.site_baskets
)
SELECT restaurant_id, array_to_string(dishes, ',') AS dish_ids, len(dishes)::INT AS set_size,
       len(holders) AS order_count, len(holders) / site_baskets AS support
FROM sets WHERE len(dishes) >= 3
