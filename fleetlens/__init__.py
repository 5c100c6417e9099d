"""fleetlens: taxi position telemetry analytics on Spark.

The feed delivers one JSON dump of position reports ("pings") per ten-minute
slot, grouped in receive batches ("envelopes").  fleetlens flattens and
validates those dumps, orders each taxi's pings the way the platform received
them, and derives per-minute activity facts, carried last-connection state,
registry-enriched dwell times and last-seen snapshots.  Every operator is a
plain ``DataFrame -> DataFrame`` function shared by batch jobs and Structured
Streaming.
"""

__version__ = "0.1.0"
