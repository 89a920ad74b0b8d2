"""Analysis of the friendship and response networks."""
