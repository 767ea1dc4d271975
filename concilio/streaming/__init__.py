"""Structured Streaming jobs that incrementally update tables as input arrives.

The jobs accept arbitrarily late data, so they use no watermark, and results do not depend on arrival order
or micro-batch boundaries. A stream restarted with the same ``out_dir`` resumes from its checkpoint.
"""
