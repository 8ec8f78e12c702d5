"""Star schema audits, the fact table quality gate, and data repairs."""
