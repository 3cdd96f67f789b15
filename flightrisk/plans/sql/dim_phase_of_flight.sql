-- uses: silver_tables star_tables
SELECT * FROM dim_phase_of_flight
