"""Reports over facts: totals, trends, rankings, attribution and campaign history."""
