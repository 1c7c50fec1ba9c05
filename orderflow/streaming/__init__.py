"""Structured Streaming jobs over landed extract files.

Landed CSV files arrive in a landing folder as one Parquet file each, with the
columns of ``extract_lines``. Spark's file stream source picks up new files,
records which files each micro-batch took in its checkpoint, and after a
restart resumes after the last committed batch. Every sink is written per
micro-batch with ``foreachBatch`` in a way that replaying a batch (after a
failure between write and commit) gives the same result: batch outputs go to
partitions named by batch id and are overwritten on replay, and keyed tables
are merged with "greatest version wins", which is idempotent.
"""
