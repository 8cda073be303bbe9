"""Column expressions and scalar math functions shared by all jobs."""
