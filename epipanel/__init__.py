"""epipanel: Spark jobs for daily epidemic panels, response-measure intervals and mobility reports.

The package is organised by role:

- ``epipanel.sources``    reading the raw tables with declared schemas, and writing work tables
- ``epipanel.functions``  column expressions: cleaning, parsing, predicates, calendar helpers
- ``epipanel.operators``  reusable DataFrame -> DataFrame operators (current records, intervals,
                          streaks and runs, rankings, upserts)
- ``epipanel.plans``      the analyses, each a function of ``(spark, data_dir)`` returning a DataFrame
- ``epipanel.streaming``  Structured Streaming ingestion jobs that keep tables current
"""

__version__ = "0.1.0"
