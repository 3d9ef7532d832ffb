"""Read input tables, stage intermediate tables and publish results."""
