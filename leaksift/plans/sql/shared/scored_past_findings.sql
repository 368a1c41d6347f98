SELECT *, $confidence() AS confidence FROM past_findings
