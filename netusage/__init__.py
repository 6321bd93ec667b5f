"""netusage: Spark jobs for mobile-network usage events.

Calls, SMS, data sessions, balance top-ups and service activations arrive as
JSON records on a stream.  The library decodes them, aggregates one-minute
totals per event type and region under a watermark, rolls those up into daily
statistics that can be recomputed safely, and provides reports and data-quality
checks.  Every operator is a DataFrame -> DataFrame function, shared by batch
and Structured Streaming code.
"""

__version__ = "0.1.0"
