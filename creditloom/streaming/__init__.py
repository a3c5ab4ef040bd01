"""Structured Streaming jobs that incrementally update stored tables from new loan book rows.

Late data is never dropped, so no job sets a watermark. Jobs that join with static tables keep
their state in the stored table itself and merge each micro-batch into it. This lets a batch be
aggregated before the join, and lets adaptive query execution, which Spark disables for stateful
streams, still split skewed keys.
"""
