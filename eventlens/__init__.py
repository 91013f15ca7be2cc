"""eventlens: event-analytics operators for Spark DataFrames and Structured Streaming.

The package turns raw event feeds (sensor telemetry lines, clickstream CSV lines,
marketing events, chat messages, small text feeds and database tables) into the
usual event-analytics results: typed ingest with quarantine, routing, running and
windowed aggregates, late-data handling, top items per window, unique visitors,
marketing-channel counts, repeated-message detection and delivery to sinks.

Layout:
    functions/  column expressions (parsing, rendering, hashing)
    sources/    table and stream readers, typed ingest of text records
    operators/  DataFrame -> DataFrame operators (scans, windows, ranking, ...)
    sinks/      writers: files, JDBC upserts, Kafka, key-value hashes
    plans/      end-to-end jobs over a folder of tables
    streaming/  the same jobs as Structured Streaming queries
    llm/        preparing text corpora for language-model training
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
