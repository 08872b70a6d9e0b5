"""Streaming jobs that incrementally update stored tables as files arrive.

Each job writes its tables and checkpoint to ``target``, and resumes from that checkpoint when rerun with the
same target. ``files_per_batch`` limits the micro-batch size. Without ``every``, a job processes the available files
and returns its table; with a trigger interval such as ``"1 minute"`` it keeps running.

Each micro-batch writes only its changes. Rental and payment streams also process rows that batch loads append to the
database, and reprocess everything if a job rewrites those tables.
"""
