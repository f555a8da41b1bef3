"""Reading snapshots: stored tables, raw snapshot text, change detection, versions, run log."""
