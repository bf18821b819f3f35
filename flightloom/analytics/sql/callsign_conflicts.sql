WITH points AS (
    SELECT DISTINCT ON (icao24, last_contact) icao24, last_contact, on_ground,
           translate(regexp_replace(callsign, '^ +| +\z', '', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM flight_states
    WHERE on_ground IS NOT NULL AND icao24 <> '000000' AND last_contact BETWEEN 1 AND ingestion_timestamp
    ORDER BY icao24, last_contact, event_id
), uses AS (
    SELECT plain, last_contact AS since,
           least(last_contact + 300, lead(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact)) AS until
    FROM points
    QUALIFY NOT on_ground AND plain <> ''
), levels AS (
    SELECT plain, moment, sum(step) AS change, sum(sum(step)) OVER (PARTITION BY plain ORDER BY moment) AS aircraft
    FROM (SELECT plain, unnest([since, until]) AS moment, unnest([1, -1]) AS step FROM uses)
    GROUP BY plain, moment
), periods AS (
    SELECT *, count(*) FILTER (aircraft - change < 2) OVER (PARTITION BY plain ORDER BY moment) AS period
    FROM levels
    WHERE aircraft > 1 OR aircraft - change > 1
)
SELECT plain AS callsign, make_timestamp(min(moment) * 1000000) AS conflict_start,
       make_timestamp(max(moment) * 1000000) AS conflict_end, max(aircraft)::BIGINT AS most_aircraft
FROM periods
GROUP BY plain, period
