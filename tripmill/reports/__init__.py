"""Read-only reports on trips, revenue and the data quality of deliveries."""
