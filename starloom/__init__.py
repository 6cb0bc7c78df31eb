"""starloom: dimensional ETL on Spark.

Builds star schemas and query-first lookup tables from raw song records,
listening logs, event CSV exports, arrival records, city demographics and
code-label files; loads them with append, replace, insert-ignore and upsert
rules; checks their quality; answers lookup and top-k questions; and
reports on listening (level history, weekly audience and cohort retention).

Everything runs as Spark DataFrame, SQL or Structured Streaming plans:
transforms are functions from DataFrames to DataFrames, and reading or
writing happens only at the edges (``sources``, ``sinks`` and ``jobs``).
"""

__version__ = "0.1.0"
