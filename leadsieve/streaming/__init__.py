"""Structured Streaming jobs for incoming CRM files.

Each call processes all available files and then returns its output table. Calling it again with the same directory
resumes from the checkpoint with exactly-once semantics, even if the previous run was interrupted.
"""
