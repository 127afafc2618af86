"""Incremental jobs on Structured Streaming.

Sources are folders that receive new Parquet files (one export batch per file or
folder).  Every job records its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch.  Outputs are either Spark's file sink, which is
exactly-once through its own commit log, or a change log written by ``foreachBatch``
where each micro-batch publishes one folder named by its batch id, staged and renamed
so that a replayed batch finds its folder complete and skips it.
"""
