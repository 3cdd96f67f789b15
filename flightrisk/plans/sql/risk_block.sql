-- Reusable select list of the 14-column risk block over risk_rows (inserted by name).
CAST(count(*) AS BIGINT) AS IncidentCount,
CAST(sum(inj0) AS BIGINT) AS TotalInjuries,
CAST(sum(fat0) AS BIGINT) AS TotalFatalities,
CAST(sum(inj0) + sum(fat0) AS BIGINT) AS TotalCasualties,
CAST(sum(inj_flag) AS BIGINT) AS InjuryIncidentCount,
CAST(sum(fat_flag) AS BIGINT) AS FatalIncidentCount,
CAST(sum(cas_flag) AS BIGINT) AS CasualtyIncidentCount,
CAST(count(*) FILTER (WHERE sev = 'LOW') AS BIGINT) AS LowSeverityIncidentCount,
CAST(count(*) FILTER (WHERE sev = 'MEDIUM') AS BIGINT) AS MediumSeverityIncidentCount,
CAST(count(*) FILTER (WHERE sev = 'HIGH') AS BIGINT) AS HighSeverityIncidentCount,
CAST(count(*) FILTER (WHERE sev = 'CRITICAL') AS BIGINT) AS CriticalSeverityIncidentCount,
CAST(count(*) FILTER (WHERE sev IS NULL OR sev = 'UNKNOWN') AS BIGINT) AS UnknownSeverityIncidentCount,
CAST(CAST((20000 * sum(fat_flag) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS FatalIncidentRate,
CAST(CAST((20000 * sum(cas_flag) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS CasualtyIncidentRate
