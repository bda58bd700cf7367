"""Thematic scoring of annotated fund and company filings on Apache Spark.

The package turns annotator output, converter reports and API feeds into
tables, finds the themes each extraction carries, weights and aggregates them
per company and filing date, and attaches the sentence that best supports each
score.  Every job is a DataFrame plan; Python runs only inside small
Arrow-batched helpers that parse XML markup and Python-literal properties.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
