-- The trips whose duration is predicted, and how long they took.
SELECT id AS delivery_id, (epoch_us(actual_delivery_time) - epoch_us(pickup_time)) / 6e7 AS actual_minutes
FROM deliveries
WHERE status = 'delivered' AND pickup_time >= TIMESTAMPTZ '2024-04-01' AND actual_delivery_time >= pickup_time
