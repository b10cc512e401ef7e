"""cinegraft: film-data integration jobs on Spark.

Stored web pages, delimited dumps and feeds become clean, typed, linked and
profiled tables.  Every job is a function from DataFrames (or a folder of
Parquet tables) to a DataFrame, so Catalyst sees one declarative plan.

Sub-packages:

* ``functions`` - Column expressions for cleaning and parsing text.
* ``sources``   - table readers, delimited/adjacency parsing and file sinks.
* ``operators`` - reusable relational operators (HTML extraction, similarity
  join, profiling, histograms, clustering, PageRank, ordering).
* ``plans``     - the end-to-end jobs built from the operators.
* ``streaming`` - restartable Structured Streaming versions of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
