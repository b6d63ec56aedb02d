"""Structured Streaming jobs that read from a landing directory and incrementally update a table in ``out_dir``.

By default, a job processes the files added since its last run, stops, and returns the updated table.
If ``every`` is set to a trigger interval, such as ``"10 minutes"``, the job runs until it is stopped.
"""
