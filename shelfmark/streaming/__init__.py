"""Tables that Structured Streaming updates incrementally as files arrive.

Feeds deliver late, out-of-order and duplicate rows, which must not cause data loss. No job
therefore sets a watermark, and each job's final table is independent of arrival order,
micro-batch boundaries and restarts.
"""
