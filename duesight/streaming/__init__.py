"""Streaming and incremental batch jobs that keep tables up to date.

Data can arrive arbitrarily late and must never be dropped, so no job sets a watermark.
Small per-key aggregates are kept in Spark's state store. State that grows with data volume is
kept in the job's output table instead, where it uses no executor memory.
"""
