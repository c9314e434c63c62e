"""Where data comes from and goes to: table readers, the session catalog,
the fixed control schemas, and versioned stores for histories and snapshots."""
