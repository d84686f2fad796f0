"""Structured Streaming jobs over landing folders.

Every stream is stateless per file except the daily confidence score, whose
running mean lives in the state store.  Sinks are written in ``foreachBatch``
to folders keyed by the micro-batch id and overwritten on replay, so a
restart from the checkpoint neither loses nor repeats a batch.  Current
views are read back by keeping, per key, the latest batch's rows.
"""
