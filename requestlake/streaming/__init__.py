"""Structured Streaming jobs that incrementally update tables as rows arrive.

Requests can reach the portal months late and must not be dropped, so no job here sets a
watermark. The resulting unbounded state is stored in tables instead of executor memory, and each
micro-batch rewrites only the affected months.
"""
