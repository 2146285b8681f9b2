"""Streaming jobs that keep a store's tables up to date as files arrive.

Each job returns its running query. Without an ``interval``, it processes all available data and
terminates; when restarted with the same ``output``, it resumes from its checkpoint. No
watermarks are used, so late data is never dropped.
"""
