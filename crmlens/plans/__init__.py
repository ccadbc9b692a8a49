"""Multi-step plans: mart refreshes, the incremental merge of sale lines,
and the runnable job per query (``jobs``)."""
