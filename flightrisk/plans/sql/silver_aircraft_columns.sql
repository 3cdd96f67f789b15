-- uses: silver_tables
SELECT * FROM silver_aircraft
