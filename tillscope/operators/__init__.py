"""Analyses implemented as DataFrame transformations.

An argument named ``events`` is a prepared event log (see :func:`prepare.prepare_events`). Unless
documented otherwise, rows are not deduplicated, a null user or date forms its own group, and
monetary values keep their decimal type.

Most analyses are lazy and only build a query plan. Those that reuse an intermediate result
materialize it eagerly in the shared directory (see :mod:`tillscope.workspace`).
"""
