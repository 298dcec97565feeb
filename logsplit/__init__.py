"""Split raw app-behaviour logs into page, display, action, start and error data.

The package turns JSON log messages read from a message topic (or from files
holding the same envelope columns) into five analysis-ready outputs, keeps a
queryable ledger of read positions, and offers batch and streaming jobs plus
monitoring reports over the same DataFrame operators.

Layout:

* ``functions``: column expressions (lenient JSON leaves, dates, keywords).
* ``sources``: table loading, topic readers, offset maps and sinks.
* ``operators``: DataFrame -> DataFrame transforms (decode, validate, split,
  encode, route, ledger bookkeeping, position checks and reports).
* ``plans``: named jobs of ``(spark, data_dir)`` that read the tables of one
  folder and return a DataFrame.
* ``streaming``: Structured Streaming jobs with checkpointed progress.
"""

__version__ = "0.1.0"
