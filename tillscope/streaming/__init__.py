"""Structured Streaming jobs that incrementally update result tables.

Events can arrive weeks late and must still be counted, so no job drops rows with a watermark.
Small state lives in Spark's state store. State that grows with the log is stored in tables keyed
by date, and each micro-batch reads only the dates it affects.
"""
