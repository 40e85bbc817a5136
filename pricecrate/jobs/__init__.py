"""Batch jobs on captures and workbooks.

A job takes the session and the folder of the input tables, and returns its main result. Jobs that
write also take ``out_dir``; without it they write to a new folder below the shared scratch folder.
"""
