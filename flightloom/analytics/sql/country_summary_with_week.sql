SELECT *, (
    SELECT count(DISTINCT icao24) FROM flight_states
    WHERE origin_country IS NOT DISTINCT FROM summary.origin_country
      AND ingestion_date::DATE BETWEEN summary.flight_date - 6 AND summary.flight_date
) AS aircraft_7d
FROM (${country_summary}) AS summary
