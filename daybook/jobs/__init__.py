"""Batch jobs that read the source directory, write warehouse tables and return the stored rows.

Each job takes a session, the source directory if needed, and ``warehouse_dir``. If that is omitted,
the job writes to a new warehouse in the cluster's shared folder, which is useful for trial runs.
Every job is safe to interrupt at any point and rerun.
"""
