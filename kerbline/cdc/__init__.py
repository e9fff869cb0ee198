"""Change data capture (CDC) for billing records: audit history, current state, and replica reconciliation."""
