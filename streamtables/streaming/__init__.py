"""Structured Streaming jobs.

Every job keeps its read progress and state in a checkpoint folder named
after the job (or consumer group) below a work folder on shared storage, so
a stopped, failed or moved job resumes where it stopped. Sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writers that write one
folder per micro-batch id once (a replayed batch finds it committed and
leaves it), so a replay is harmless and nothing is ever deleted. Jobs run
with ``trigger(availableNow=True)``: they take everything present, in bounded
micro-batches, and stop; scheduling them again continues from the checkpoint.
"""
