"""Statistical campaign models fitted with distributed aggregations."""
