"""Reading raw tables, landing extracts, and publishing models."""
