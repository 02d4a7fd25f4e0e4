"""Personal data in text, found by weak supervision.

``kinds`` says what to look for, ``labelers`` finds candidates and lets simple rules vote on them,
``label_model`` learns how far to trust each rule, and ``detection`` applies the result. All work
on texts is done by built-in expressions.
"""
