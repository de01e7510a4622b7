"""weave: log, message, word, wide-column, document and change-stream jobs on Spark.

The package is organised by layer:

* ``weave.sources``   -- readers and writers (Parquet tables, text, JSON lines, TSV, JDBC,
  topic stand-ins).
* ``weave.functions`` -- column-expression builders (tokenising, JSON fragment decoding,
  time parsing, global row numbering).
* ``weave.operators`` -- ``DataFrame -> DataFrame`` jobs per domain (logs, messages, words,
  wide cells, documents, change events, sketches).
* ``weave.streaming`` -- Structured Streaming jobs (stateful reassembly, running word counts,
  per-batch concatenation, change capture).
* ``weave.plans``     -- ready-to-run jobs that take ``(spark, tables_dir)`` and return the
  result DataFrame.
"""

__version__ = "0.1.0"
