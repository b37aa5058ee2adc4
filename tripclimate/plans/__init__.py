"""Jobs composed from the operators: lookups, staging, gold, analytics, audits."""
