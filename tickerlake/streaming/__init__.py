"""Structured Streaming versions of the lake's merges.

Each job reads landed files as an unbounded stream and merges every micro-batch into a
stored table, rewriting only the partitions that the batch touches.  Nothing is kept in
memory between batches.  The merges take rows in any order and the same batch twice, so
a stream started again from its checkpoint neither loses nor doubles rows.
"""
