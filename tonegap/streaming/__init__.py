"""Structured Streaming jobs built from the batch operators.

Every job reads files as they land, processes each micro-batch with
``foreachBatch`` and writes that batch's output under its batch id with
dynamic partition overwrite.  With the checkpointed file source each file
belongs to exactly one batch, and a batch replayed after a failure rewrites
the same partition, so results are exactly once without unbounded state.
"""
