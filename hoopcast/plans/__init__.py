"""End-to-end jobs: ingest, features, training, scoring and the daily run."""
