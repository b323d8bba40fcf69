"""Structured Streaming jobs that incrementally update stored tables as files arrive.

None of them sets a watermark, because late rows must not be dropped and late duplicates must not be counted
twice. The stored results do not depend on batch boundaries, arrival order or restarts.
"""
