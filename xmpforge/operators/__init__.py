"""Table-level steps: selection, tags, records, reconciliation and sidecar documents."""
