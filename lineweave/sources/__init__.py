"""Reading the raw tables, resolving line deliveries and writing result tables."""
