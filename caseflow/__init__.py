"""caseflow: keep an external receiver in step with a table of case records, on Spark.

The package detects cases that are new, edited, failed or in flight, enriches them with
lookup tables and their latest history note, renders them as SOAP or JSON payloads,
delivers them in batches, tracks the delivery state of every case, and audits keys,
column rules and references across the case tables.

Layout:

- ``sources``    typed table reads, the write-side store, delivery transports
- ``functions``  column expressions (prefix match, change detection, UUID and number
                 parsing, JSON and XML rendering)
- ``operators``  reusable DataFrame -> DataFrame operators (latest row per key, keyed
                 update, case joins, integrity audits, delivery statistics, job API)
- ``plans``      the case jobs built from them (summary, dispatch, worker, monitoring)
- ``streaming``  Structured Streaming versions of the worker and its state updates
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
