"""Multi-step jobs that write tables: loads, merges, reports, validation and publishing."""
