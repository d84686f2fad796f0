"""Recurrent forecasters in NumPy, run inside Spark tasks, and a pluggable text model."""
