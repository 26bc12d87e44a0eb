"""Structured Streaming jobs over the message log.

Each job reads the log as a stream with a declared schema, keeps its progress
in a checkpoint under the session's checkpoint folder and writes through an
exactly-once sink, so a restart resumes after the last offset it committed and
a replayed batch adds nothing twice.  Run over a bounded log (``availableNow``)
they give the same rows as the batch queries.
"""
