-- uses: silver_tables star_tables
SELECT IncidentYear, {risk_block} FROM risk_rows GROUP BY IncidentYear
