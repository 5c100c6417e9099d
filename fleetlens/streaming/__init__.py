"""Structured Streaming jobs over landed dump documents.

Sources are folders of dump documents (see :mod:`fleetlens.sources.dumps`),
read with ``readStream`` and an explicit schema.  Every job is checkpointed;
per micro-batch writes are idempotent (keyed by dump slot or batch id), so a
restart or a replayed batch adds no rows.
"""
