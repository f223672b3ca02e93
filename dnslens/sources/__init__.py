"""Sources and sinks: capture files, frame decoding, the event archive, the
flat archive, the JSON event log and CSV exports."""
