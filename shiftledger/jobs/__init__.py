"""Runnable jobs: each takes a SparkSession and the folder of input tables.

A job reads the raw inputs it needs (only the columns it uses), composes the
plans of :mod:`shiftledger.plans` and returns a DataFrame.  Jobs that maintain
tables publish them through :mod:`shiftledger.sources.store`.
"""
