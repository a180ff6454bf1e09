"""Operators for preprocessing language model training data.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Scoring operators append their columns to the
input, overwriting any with the same name. Other operators select their required columns first, so extra input
columns cannot cause name collisions. Null text is treated as empty, and an empty input produces an empty result.

Nothing else in the library imports this package.
"""
