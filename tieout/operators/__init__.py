"""DataFrame transformations that implement all business rules and their supporting joins.

Inputs follow the schemas in ``tieout.sources.schemas``, with missing numeric values as null.

Data may be heavily skewed toward a single account, security or household. Rows are therefore
aggregated before they are shuffled, and windows and collected lists only span rows that have
already been reduced to one per date, or that come from a single report.
"""
