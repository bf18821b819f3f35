SELECT ingestion_date::DATE AS flight_date, position_source, count(*) AS state_count,
       count(DISTINCT icao24) AS unique_aircraft, count(*) - count(longitude + latitude) AS unlocated_count
FROM flight_states
WHERE flight_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-09'
  AND (origin_country IS NULL OR origin_country <> 'Îles d''Elthandia')
GROUP BY ALL
