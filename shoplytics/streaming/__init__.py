"""Structured Streaming jobs: sources, stateful counters, the click gate and the
watermarked live variants.  Transformations are shared with the batch jobs."""
