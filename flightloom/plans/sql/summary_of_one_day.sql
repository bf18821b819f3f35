SELECT * FROM (${country_summary}) WHERE flight_date = DATE '2024-03-06'
