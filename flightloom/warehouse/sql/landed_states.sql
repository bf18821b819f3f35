SELECT * FROM flight_states
