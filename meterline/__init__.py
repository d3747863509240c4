"""Usage metering and invoicing on Spark.

Raw usage requests are validated and deduplicated into an event log, the log is
totalled per tenant and event type in minute, hour and day event-time windows,
and the daily totals are priced into month-to-date invoices. Every step is a
DataFrame-to-DataFrame function, so batch jobs and Structured Streaming share it.
"""

__version__ = "0.1.0"
