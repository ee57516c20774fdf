"""kestrel: DataFrame and Structured Streaming jobs for rating matrices, token counts,
graph components, versioned key-value tables, client-history audits, password hashing
and room-occupancy alerts.

Every job is a plain function from DataFrames to DataFrames (``kestrel.operators``),
wired to tables by ``kestrel.plans`` and to streams by ``kestrel.streaming``.
"""

__version__ = "0.1.0"
