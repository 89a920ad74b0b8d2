"""Data quality reports on the raw layer and the transports."""
