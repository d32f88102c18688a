"""Incremental and streaming loads over a landing folder of daily log files.

The file stream source remembers which files were read (in its checkpoint),
so each run loads only new files, a stop loses nothing and a run with no new
files does nothing. Every micro-batch writes its output into its own attempt
folder and then records which attempt counts; a batch retried after that
record is skipped, an attempt that failed before it is ignored, and nothing
is overwritten or deleted. Results are read back as the latest or merged
value per key over the committed batch outputs.
"""
