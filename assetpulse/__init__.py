"""assetpulse: building and equipment telemetry analytics on Spark.

Audits raw asset, reading and event feeds, cleans them into a star schema,
builds hourly and daily aggregates, answers the operational questions on top
of them and follows the asset hierarchy, all as DataFrame jobs.
"""
