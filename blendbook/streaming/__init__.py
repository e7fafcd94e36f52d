"""Structured Streaming jobs.

Each job processes the files added to its input table since its last run with the same `output_dir`,
and returns the table it maintains. With a trigger `interval` (e.g. "10 minutes") it keeps running instead.
No job sets a watermark, because billing and scoring must include arbitrarily late data.
"""
