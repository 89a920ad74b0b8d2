"""The property graph: the detail layer as a vertex table and an edge table."""
