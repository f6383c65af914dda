"""Runnable jobs over a folder of stored tables.

Every job takes (spark, data_dir) and returns a DataFrame. Jobs that keep
state or record failures also write new table versions and error rows under
the session's shared output root (see feedweave.workspace).
"""
