"""Streaming jobs that incrementally update stored results.

Log rows can arrive weeks late and audits must not miss any, so no watermarks are used. Rather than
hold every key in executor state, each job checks a micro-batch against its own stored tables. For
tables that grow over time, it reads only the relevant dates and filters to the batch's keys at the
scan. Replaying the last batch is idempotent, so results stay exactly-once across restarts.
"""
