"""Read raw extracts and partner deliveries, and write reports and persisted tables."""
