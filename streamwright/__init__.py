"""streamwright: stream and table analytics on Spark DataFrames.

Operators are plain ``DataFrame -> DataFrame`` functions that work on batch tables and on
streaming DataFrames alike. Jobs in ``streamwright.plans`` compose them into the queries a
data team runs: record decoding with quarantine, running and windowed aggregates, stream
joins, late-data handling, keyed state, hashtag and sentiment analytics, and delivery to
files, topics and keyed stores.
"""

__all__ = ["session", "tables"]
