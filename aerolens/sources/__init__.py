"""Sources and sinks: stored poll responses, the state topic, the lake and the raw table."""
