"""Structured Streaming versions of the loads and counts.

Every stream keeps its progress (and aggregation state) in a checkpoint under
the session's shared folder, so a stopped query restarted with the same
checkpoint continues without double counting.  No watermark is set: these
aggregates are keyed by film, value, day or film id, so their state stays
bounded by the catalog and calendar, and no late row is ever dropped.
"""
