SELECT StepLogId, RunId, StepName, ProcedureName, TargetSchema, StepStatus, StartTime, EndTime,
       DurationSeconds, ErrorMessage
FROM step_log ORDER BY StepLogId DESC LIMIT 50
