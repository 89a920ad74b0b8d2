"""Machine learning models trained on activity, friendship and membership data."""
