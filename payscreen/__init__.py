"""Payment screening on Spark.

Decodes payment messages landed from broker topics, accepts or rejects each
payment against an amount threshold, keeps a ledger with the latest version of
every payment, computes event-time window statistics, raises alerts on bursts
of rejections and maintains a feed of recent decisions. Every operator is a
``DataFrame -> DataFrame`` function that works on batch and, where it makes
sense, streaming input.
"""

__all__ = ["schemas", "session"]
