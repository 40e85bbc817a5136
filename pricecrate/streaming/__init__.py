"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Captures can arrive days late and archive rows weeks late, and none may be dropped, so there is no
watermark. Each job appends to a narrow fact log and recomputes only the part of its result that a batch
affects. Jobs can be interrupted at any time: the unfinished batch is replayed, and replays are idempotent.

Every job takes a ``Feed``. By default, it streams the files of its input table.
"""
