"""The bookshop's jobs, put together from the operators.

A job takes a session and the folder of the source extracts, and returns a DataFrame. A job that
stores tables also takes `target_dir`; without one it writes to a new folder in shared storage.
"""
