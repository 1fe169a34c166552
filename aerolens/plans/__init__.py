"""End-to-end plans: quality-gated builds, backfills, incremental refreshes and jobs."""
