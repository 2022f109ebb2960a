"""Scalar column functions: cleansing, calendar and employee rules."""
