"""Read-only data quality checks that report invalid rows and reconciliation mismatches."""
