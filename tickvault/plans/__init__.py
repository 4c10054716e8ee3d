"""End-to-end jobs: publish, archive, raw archive and history backfill."""
