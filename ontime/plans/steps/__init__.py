"""Individual pipeline steps, each applied to a full input table.

Use these to inspect intermediate results when a load produces an unexpected row.
"""
