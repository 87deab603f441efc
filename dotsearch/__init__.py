"""dotsearch: article semantic search as Spark jobs.

Reads an article download (CSV or Parquet), cleans and composes the text,
assigns dense position ids, embeds the text with a pluggable encoder, keeps
the vectors in a versioned Parquet index that supports full refresh and keyed
upsert, and answers exact or approximate top-k dot-product searches for a
whole table of queries.  Everything is a DataFrame job; numpy runs only inside
Spark tasks where a blocked matrix product beats per-row expressions.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
