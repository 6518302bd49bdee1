"""Structured Streaming jobs that keep a message store and reports current.

Every batch is folded into a table of buckets: only the buckets with new rows
are read, merged and replaced. Nothing but the stream's progress lives in its
checkpoint, so a stopped job goes on where it left off, and any split into
batches ends in the same tables. No watermark drops late data.
"""
