"""Candidate models to replace the current recommender, and the evaluations used to compare them.

A ``fit_*`` function writes a model's tables in a :class:`~reelmart.storage.tables.Transaction`, and the matching
``with_*`` function scores rows using a stored snapshot of those tables.
"""
