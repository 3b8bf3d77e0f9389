"""Streaming jobs that read a table as a file source.

Each run processes the files that have arrived since the previous run and returns the resulting table.
Rerunning with the same ``output_dir`` resumes from its ``checkpoint`` without dropping or duplicating
rows. Results are independent of arrival order, micro-batch boundaries and restarts.
"""

FILES_PER_BATCH = 1000
