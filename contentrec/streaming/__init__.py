"""Structured Streaming jobs that process files as they arrive.

Each job checkpoints to ``output/progress`` and resumes from there. By default, a call processes all available
files and returns. If ``every`` is set, it keeps running and triggers a micro-batch at that interval.
"""
