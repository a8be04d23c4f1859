"""Storage for results: scratch tables, keyed tables and date-partitioned tables."""
