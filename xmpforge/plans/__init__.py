"""End-to-end jobs: plan, report, preview, apply and table-backed upsert."""
