"""DataFrame-to-DataFrame transformations.

Operators are lazy and only build query plans, except for multi-pass operators, which materialize
intermediate results in the shared directory.
"""
