"""Tables maintained incrementally with Structured Streaming.

Rows can arrive weeks late and must never be dropped, so no watermark could ever evict state. State
is therefore kept on disk. Each micro-batch is appended to date-partitioned *journals*, and only the
affected days, or parts of days, are recomputed from them. A result table never depends on its own
previous state, so replaying a micro-batch that failed at any point repairs the table.
"""
