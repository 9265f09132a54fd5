"""Structured Streaming jobs for landed feeds.

Every stream reads a landing folder with a file source and applies each
micro-batch with ``foreachBatch``.  Progress lives in the query checkpoint;
every write is keyed on the batch id (see ``trailhead.operators.changelog``),
so a micro-batch replayed after a failure changes nothing.  No watermark is
used: late rows are never dropped, and de-duplication is done against the
already-written table rather than an ever-growing state store.

Landed files go directly into the landing folder or into ``key=value``
subfolders; Spark's file source does not look into other subfolders.
"""
