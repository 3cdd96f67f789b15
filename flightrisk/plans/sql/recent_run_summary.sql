SELECT r.RunId, r.PipelineName, r.RunStatus, r.StartTime AS RunStartTime, r.EndTime AS RunEndTime,
       r.DurationSeconds AS RunDurationSeconds, r.ServerName, r.DatabaseName, r.LoginName, r.HostName,
       r.ApplicationName, r.ErrorMessage AS RunErrorMessage, s.StepLogId, s.StepName, s.ProcedureName,
       s.TargetSchema, s.StepStatus, s.StartTime AS StepStartTime, s.EndTime AS StepEndTime,
       s.DurationSeconds AS StepDurationSeconds, s.RowsInserted, s.RowsUpdated, s.RowsDeleted,
       s.ErrorMessage AS StepErrorMessage
FROM run_log r LEFT JOIN step_log s ON s.RunId = r.RunId
ORDER BY r.RunId DESC, s.StepLogId DESC NULLS LAST LIMIT 100
