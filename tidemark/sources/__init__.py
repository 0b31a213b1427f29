"""Table schemas, table storage and the tick-topic message codec."""
