WITH RECURSIVE routes AS (
    SELECT DISTINCT from_lat, from_lon, to_lat, to_lon FROM (${ground_trips})
), chains AS (
    SELECT *, 1 AS trips FROM routes
    UNION
    SELECT chains.from_lat, chains.from_lon, routes.to_lat, routes.to_lon, trips + 1
    FROM chains JOIN routes ON routes.from_lat = chains.to_lat AND routes.from_lon = chains.to_lon
    WHERE trips < (SELECT count(DISTINCT (from_lat, from_lon)) FROM routes)
)
SELECT from_lat, from_lon, to_lat, to_lon, min(trips) AS min_trips
FROM chains
WHERE from_lat <> to_lat OR from_lon <> to_lon
GROUP BY ALL
