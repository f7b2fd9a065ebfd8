"""Structured Streaming jobs that incrementally update stored tables.

Each job has its own directory for its checkpoint and tables, and can be stopped and restarted
at any point. No job uses a watermark, so late-arriving data is never dropped.
"""
