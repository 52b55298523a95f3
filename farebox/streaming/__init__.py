"""Structured Streaming jobs that take each arriving lake file exactly once.

Every job reads a folder as a file stream with a declared schema, keeps its
progress in a checkpoint folder and writes idempotently, so it can be stopped
and restarted at any point without losing or doubling rows.  Each ``run_*``
function processes what is available and returns; long-running deployments
start the same queries with a processing-time trigger instead.
"""
