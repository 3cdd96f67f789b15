-- uses: silver_tables star_tables
SELECT * FROM fact_incidents
