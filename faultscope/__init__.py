"""Crash analytics for fleets of embedded devices, built on Spark DataFrames.

The package reads uploaded crash logs, debugger transcripts, core-file
listings, sidecar metadata and device snapshots; gives each crash a
signature, cause, severity, confidence and fix from rule catalogs or a
trainable keyword model; and answers investigation queries (distributions,
hourly rates, timelines, search) as composable DataFrame functions and
Structured Streaming jobs.

Subpackages:

* ``functions`` - column expressions (lenient parsing, rule lookups, stack text).
* ``operators`` - DataFrame-to-DataFrame operators.
* ``sources`` - readers and writers of tables, reports and the crash store.
* ``plans`` - jobs that read a folder of tables and compose operators.
* ``streaming`` - the continuous versions of ingestion and rate tracking.
"""
