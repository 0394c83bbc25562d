"""Structured Streaming jobs that keep the case panel, continent totals, crossing alerts and the
mobility table current as new files of records land.

Each job comes in two forms: ``start_*`` returns the running query (pass ``available_now=False``
and a ``processing_time`` to keep it running), and ``stream_*`` runs until it has caught up with
the files present and returns the table it maintains.
"""

__all__ = [
]
