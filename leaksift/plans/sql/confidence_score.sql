SELECT finding_id, confidence FROM $scored_past_findings()
