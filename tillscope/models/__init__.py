"""Predictive models and estimators trained on the log.

A ``cutoff`` is the first date excluded from training. Actuals from that date onward are returned
alongside the predictions so that every run can be evaluated.
"""
