"""Output storage: CSV reports, Parquet tables and scratch space.

Existing data is never overwritten or deleted. Every write goes to a new revision directory, which
becomes visible only once it is committed. As a result, a failed job leaves the previous state intact,
readers never see partial writes, and every revision of a report is retained.
"""
