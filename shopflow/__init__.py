"""shopflow: the log, activity, alert, change-capture and token-count jobs of a
mobile shop app, written as Spark DataFrame and Structured Streaming jobs.

Layout:
    functions/  column expressions (JSON fields, day and hour, token splitting, orderings)
    sources/    readers of landed tables and streams (topics, change feed, text, JDBC)
    sinks/      writers (topics, daily archive, daily active device table)
    operators/  DataFrame -> DataFrame transformations, shared by batch and streaming
    streaming/  whole Structured Streaming jobs with checkpoints
    plans/      named end-to-end queries over a folder of landed tables
"""

__version__ = "0.1.0"
