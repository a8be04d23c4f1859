"""General-purpose, skew-resistant DataFrame operators: a hot key never overloads a single task.

Time-based operators expect timestamps as microseconds in a column named ``at_us``.
"""
