"""Structured Streaming jobs that incrementally update tables as new data arrives.

Events can arrive days late and must never be dropped, so no watermark could safely evict state.
The jobs therefore store their state in tables partitioned by date and site bucket, and each
micro-batch reads only the affected partitions. Batch processing is idempotent.
"""
