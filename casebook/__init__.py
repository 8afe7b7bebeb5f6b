"""casebook: test-evidence analytics on Spark.

Test plans are written in Markdown; every ingestion of a file is a new version,
and a parser turns each version into a JSON section tree. casebook turns those
trees into classified sections, test cases, evidence, issues and metrics with
DataFrame operators, keeps every version for history and as-of questions, and
offers incremental (Structured Streaming) forms of the status tables.
"""

__version__ = "0.1.0"
