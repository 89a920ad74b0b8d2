"""Move events between the raw layer and the two transports, topics and files."""
