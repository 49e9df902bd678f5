"""Structured Streaming jobs.

Each job processes all available files, then stops and returns its output table. When rerun with
the same ``output_dir``, it resumes from its checkpoint without losing or duplicating rows. Given a
``TriggerConfig`` with an interval, it keeps running and processes new files as they arrive.
"""
