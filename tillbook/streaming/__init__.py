"""Streaming jobs that incrementally update stored tables as files arrive.

These jobs accept arbitrarily late data, so none uses a watermark. State is kept either in a small streaming
aggregation or in the stored tables themselves, where each micro-batch writes only the rows it changes.
Rerunning a job with the same `output` resumes from its checkpoint.
"""
