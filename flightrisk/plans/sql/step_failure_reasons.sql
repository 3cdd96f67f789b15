SELECT StepName,
       CASE WHEN ErrorMessage IS NOT NULL
            THEN substr(trim(regexp_extract(ErrorMessage, '^([^.\r\n]*)', 1), ' '), 1, 200) END AS Reason,
       CAST(count(*) AS BIGINT) AS Failures, CAST(count(DISTINCT RunId) AS BIGINT) AS Runs,
       min(StartTime) AS FirstSeen, max(StartTime) AS LastSeen
FROM step_log WHERE StepStatus = 'Failed' GROUP BY 1, 2
