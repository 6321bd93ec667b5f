"""Structured Streaming jobs over the usage topic.

Each job is a ``start_*`` function taking a record stream (from Kafka or a
folder, see :mod:`netusage.sources.streams`), output locations and a
checkpoint path, and returning the running ``StreamingQuery``.  Offsets and
state live in the checkpoint, so a restarted job resumes where it stopped.
"""
