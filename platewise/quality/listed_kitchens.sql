-- The kitchens nested in the sites, as a table.
SELECT unnest(kitchen) FROM (SELECT unnest(kitchens) AS kitchen FROM restaurants) WHERE kitchen IS NOT NULL
