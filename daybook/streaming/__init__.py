"""Structured Streaming jobs that read files from a table's landing directory.

Each job processes any new files, stops, and returns the current contents of its output table.
Rerunning with the same ``warehouse_dir`` resumes from the checkpoint. Late rows are never
dropped, and results do not depend on arrival order, micro-batch boundaries or restarts.
"""
