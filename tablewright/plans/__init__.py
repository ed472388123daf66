"""Distributed building blocks shared by the operators.

Each replaces a Spark idiom that bottlenecks on a single task for large or skewed tables:
``percentile``, an unpartitioned window, a cross join or an unchecked broadcast.
"""
