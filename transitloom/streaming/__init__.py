"""Streaming jobs that incrementally update a store as files arrive in an inbox.

An inbox has the same layout as a landing folder, with a directory of Parquet files per table. Each
job has two entry points. ``start_...`` runs it as a Structured Streaming query, checkpointed next
to its output. ``stream_...`` replays a complete landing folder through the same query and returns
the final result, for backfills and verification.

Late deliveries are never dropped, so no job sets a watermark. State is stored on disk.
"""
