"""Declared-schema reads of the delivered tables, stored snapshots, landing and merging."""
