"""Runnable jobs. Each takes a session and the folder holding the input
tables and returns a DataFrame; jobs that persist results write them under the
session's output root (see ``lexiclass.session``)."""
