"""keyflow: keyed event-stream enrichment on Spark.

Reads JSON records from message-log topics (or landed dumps of them),
decodes and rekeys them, keeps the latest record per key, joins each event
to the version of its entity current at that moment, joins two streams
within a time window, collects per-key lists and publishes JSON records,
in batch and with Structured Streaming.
"""

__version__ = "0.1.0"
