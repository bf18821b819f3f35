SELECT ingestion_date::DATE AS ingestion_date, field_name, count(is_good) AS checked_count,
       count(*) FILTER (NOT is_good) AS bad_count
FROM (
    SELECT ingestion_date,
           regexp_full_match(icao24, '[0-9a-f]{6}') AS icao24, regexp_full_match(squawk, '[0-7]{4}') AS squawk,
           abs(longitude) <= 180 AS longitude, abs(latitude) <= 90 AS latitude, velocity >= 0 AS velocity,
           true_track BETWEEN 0 AND 360 AS true_track, position_source BETWEEN 0 AND 3 AS position_source,
           last_contact BETWEEN 1 AND ingestion_timestamp AS last_contact
    FROM flight_states
) UNPIVOT INCLUDE NULLS (is_good FOR field_name IN (COLUMNS(* EXCLUDE (ingestion_date))))
GROUP BY ALL
