WITH points AS (
    SELECT DISTINCT ON (icao24, last_contact) * FROM flight_states
    WHERE icao24 <> '000000' AND origin_country <> '' AND last_contact BETWEEN 1 AND ingestion_timestamp
    ORDER BY event_id
), changes AS (
    SELECT icao24, origin_country, last_contact AS valid_from FROM points
    QUALIFY origin_country IS DISTINCT FROM lag(origin_country) OVER (PARTITION BY icao24 ORDER BY last_contact)
)
SELECT *, lead(valid_from) OVER (PARTITION BY icao24 ORDER BY valid_from) AS valid_to FROM changes
