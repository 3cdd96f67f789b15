-- uses: silver_tables star_tables
SELECT * FROM dim_weather
