"""Structured Streaming jobs that process new files incrementally.

Each job stores its checkpoint alongside its output, so a restart reads only unprocessed files.
Sinks are idempotent, so replaying a batch does not create duplicates. There are no watermarks:
late-arriving reports are never dropped.
"""
