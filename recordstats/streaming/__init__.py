"""Structured Streaming versions of the jobs.

Running totals are Spark stateful aggregations (state kept in the
checkpointed state store) whose changed rows are committed after every
micro-batch as one folder per batch of a changelog; ``read_latest`` gives the
current totals. Restarting from the same checkpoint neither loses nor
double-counts lines: a replayed batch finds its folder already committed.
"""
