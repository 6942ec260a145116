"""Job entry points that run on a data directory: `job(spark, data_dir) -> DataFrame`.

Jobs that write also take `work_dir`, the directory for their store, output and quarantine. Pass the
same directory again to reuse the store or resume a stream. By default, each call creates a new
directory under `spark.checkpoint.dir`.
"""
