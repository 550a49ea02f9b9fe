"""Structured Streaming jobs over landing folders.

Every job reads a folder of landed files with an explicit schema and applies
each micro-batch with ``foreachBatch``. A micro-batch writes only into its
own ``batch=<id>`` folder, replacing it, and computes from the folders of
earlier batches only, so a batch that is replayed after a failure lands on
the same result: restarts lose and double nothing. Readers resolve the
stored batches into the current table (the newest delivery of a bar, the
merged partial bars, the latest alerts of a series).
"""
