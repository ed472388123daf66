"""DataFrame operators.

Plain functions return a new DataFrame. ``fit_*`` functions compute statistics from the input and return a
``Step``. All operators treat nulls and non-finite numbers as missing, and compare strings exactly.
"""
