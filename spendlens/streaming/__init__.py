"""Streaming jobs that update tables as new Parquet files land in a source table's folder.

By default a job processes the available files and returns; rerun with the same ``output`` folder,
it processes only new files. With a trigger ``interval`` such as "1 minute" it keeps running.
``files_per_batch`` limits the size of a micro-batch.

Late data is always included, so no job sets a watermark. Aggregation state is stored off-heap in
RocksDB and all other state in tables; both are persisted in the output folder.
"""
