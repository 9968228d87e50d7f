"""Data quality checks, repairs and audits for vendor deliveries and the fact store."""
