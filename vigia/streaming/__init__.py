"""Structured Streaming jobs that keep silver, the weekly outcome mart and the metrics
tables current while files land.

Each job writes its results as a change log: every micro-batch writes its changes to
``<table>/changes/batch=<id>``, overwriting that one folder. A micro-batch that is
re-run after a failure has the same id and the same input (the offsets are logged in
the checkpoint first), so the rewrite is idempotent and nothing is counted twice. The
``read_*`` functions resolve a change log into the current table, and the ``compact_*``
functions store it resolved.
"""
