"""DataFrame transformations. They never read the system clock or modify a stored table.

Any table may be heavily skewed towards one business key, so no operator sends all rows of a key
to a single task. Operators aggregate before shuffling, join with ``joins.join_lookup`` and use
``timeline`` for time-ordered processing.

Internal columns are prefixed with an underscore, so source column names must not start with one.
"""
