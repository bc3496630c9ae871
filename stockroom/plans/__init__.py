"""Jobs: each reads the source tables from a folder, runs its operators and returns the result.

Jobs that publish tables write them under ``out_dir`` or, by default, under the shared folder
named by ``spark.checkpoint.dir``.
"""
