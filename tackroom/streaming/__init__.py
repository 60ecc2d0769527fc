"""Structured Streaming versions of cleaning and the marts.

Exports arrive as files. A stream per entity cleans each micro-batch and appends
its results to a table of batch outputs; readers combine the batch outputs with
the same winner rule as batch cleaning, so the final table does not depend on
arrival order, late rows or repeated deliveries.
"""
