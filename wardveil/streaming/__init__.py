"""Structured Streaming versions of the batch jobs, applying the same rules.

Each takes a streaming DataFrame and a dedicated target directory, and returns the running query.
The checkpoint is stored inside the target, so a restarted query resumes exactly where it stopped.

None of them uses a watermark, because late and duplicate rows must be handled however late they
arrive. State therefore grows with the number of distinct events or orders and should be kept in
the RocksDB state store, which ``wardveil.session`` configures.
"""
