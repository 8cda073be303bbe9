"""Data quality checks for raw deliveries and typed tables. Each check returns a report."""
