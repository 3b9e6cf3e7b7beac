"""Continuous versions of crash ingestion, triage, hourly rates and core arrivals.

Every job reads a landing folder as a Structured Streaming source, writes
through ``foreachBatch`` with writes keyed by the micro-batch id (so a
replayed batch overwrites its own output instead of adding to it) and keeps
its progress in a checkpoint folder, so a restart neither loses nor repeats
rows.  Results over the whole input do not depend on where micro-batch
boundaries fall.
"""
