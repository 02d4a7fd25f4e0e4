"""Main text extraction from web pages using per-host layout consensus.

``markup`` parses a page, ``containers`` scores its containers, and ``consensus`` is the Spark job.
"""
