"""Structured Streaming jobs for incoming requests, sales reports and weekly conditions.

A `start_*` function runs on any stream with the declared schema and stores its checkpoint next to
its output, so restarting with the same folder resumes the query. A `stream_*` function backfills
that output by replaying a stored table through the job.
"""
