"""The four daily marts and the jobs that publish, backfill and restate them."""
