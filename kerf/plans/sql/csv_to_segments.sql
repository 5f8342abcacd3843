SELECT * FROM ${activity_segments: event_log=accepted_log}
