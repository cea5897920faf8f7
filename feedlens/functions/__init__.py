"""Column expressions shared by the feeds, windows and audits."""
