"""The detail layer: typed rows that satisfy uniqueness, foreign key and allowed-value constraints."""
