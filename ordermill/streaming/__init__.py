"""Tables maintained incrementally with Structured Streaming.

Rows can arrive weeks late and must still be included, so no job sets a watermark. State is stored
on disk instead, in RocksDB or in the job's own tables. Results are independent of micro-batch
boundaries, arrival order and restarts.
"""
