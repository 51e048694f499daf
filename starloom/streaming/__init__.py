"""Structured Streaming jobs: the same loads and reports, fed by file streams.

Each job reads its source folder as a file stream, keeps its progress in a
checkpoint folder under the warehouse and publishes through ``foreachBatch``
into warehouse tables, so a stopped job resumes where its last committed
micro-batch ended and a replayed micro-batch changes nothing.
"""
