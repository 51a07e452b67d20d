"""Structured Streaming versions of the loads and reports.

Sources are file streams over landing folders (new extract files are picked up as they
arrive); progress lives in a checkpoint folder, so a stopped job restarts where it left
off, neither losing nor repeating rows.
"""
