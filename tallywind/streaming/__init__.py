"""Streaming jobs that process feed files as they arrive.

Rows can arrive weeks late and must still be included, so none of these jobs uses a watermark. To
avoid unbounded streaming state, they store state in partitioned tables, and each micro-batch reads
only the partitions it affects. A job restarted with the same output directory resumes where it
stopped, and every batch is applied exactly once.
"""
