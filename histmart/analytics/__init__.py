"""Read-only audits, reports and models over the warehouse."""
