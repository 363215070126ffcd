"""Structured Streaming jobs over the same input tables as the batch jobs.

Each job stores its checkpoint in its output folder. When rerun with the same ``output_dir``, it
resumes from the checkpoint and processes new files without losing or duplicating output.
"""
