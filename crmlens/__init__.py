"""crmlens: retail customer analytics as Spark DataFrame jobs.

Subpackages: ``functions`` (column expressions), ``sources`` (tables,
budget sheet, stored marts), ``operators`` (the analytics), ``plans``
(refresh jobs, incremental merge, runnable jobs) and ``streaming`` (the
near-real-time daily sales table).
"""
