"""Job entry points. Each reads its inputs, composes operators, writes any outputs and returns its main table.

Most take ``(spark, data_dir)``, where ``data_dir`` contains the input tables. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
