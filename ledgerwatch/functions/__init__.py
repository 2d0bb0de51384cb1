"""Column expressions shared by the rules: alert text and zone-free time keys."""
