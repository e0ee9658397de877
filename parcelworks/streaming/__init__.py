"""Streaming jobs that incrementally update tables as files arrive in the input tables' folders.

Events can reach the source stores weeks late, so no job uses a watermark: results are independent of arrival order
and batch boundaries. Each job stores its checkpoint alongside its tables, and restarting it with the same
``output_dir`` resumes processing without data loss or duplicates.
"""
