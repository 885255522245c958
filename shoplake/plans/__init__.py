"""Named jobs over the shop's tables, each taking ``(spark, tables_dir)``."""
