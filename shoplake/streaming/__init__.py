"""Structured Streaming jobs over the event arrival stream.

Every job reads arrival files with a declared schema, keeps its progress in
a checkpoint folder and writes idempotently, so a job can be stopped and
restarted at any point without losing or repeating rows.  Jobs are run with
``availableNow`` triggers by :func:`shoplake.streaming.source.run_until_caught_up`;
on a cluster the same queries run continuously with a processing-time
trigger.
"""
