WITH daily AS (SELECT * FROM (${country_summary}) WHERE origin_country IS NOT NULL)
SELECT today.flight_date,
       row_number() OVER (
           PARTITION BY today.flight_date
           ORDER BY today.unique_aircraft DESC, today.total_flights DESC, today.origin_country
       )::INT AS country_rank,
       today.origin_country, today.unique_aircraft, today.total_flights,
       today.total_flights / sum(today.total_flights) OVER (PARTITION BY today.flight_date) AS traffic_share,
       today.unique_aircraft - yesterday.unique_aircraft AS aircraft_change
FROM daily AS today
LEFT JOIN daily AS yesterday
    ON yesterday.origin_country = today.origin_country AND yesterday.flight_date = today.flight_date - 1
QUALIFY country_rank <= 10
