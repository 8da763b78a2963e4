"""Incremental ingestion of newly stored responses with Structured Streaming.

Each stream reads a response table as an append-only file source and applies every
micro-batch with ``foreachBatch`` to a Parquet table that holds the current state:
fixtures per league, players per league, match rows per player. The table is also
the version store: a batch replaces a key's rows only when its response is newer
than the one recorded in the table, so replays after a restart, late rows and
repeated responses change nothing. Batches add versions to the table and never rewrite
stored rows, so a job may stop at any point without losing any.
"""
