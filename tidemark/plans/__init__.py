"""Jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs, runs the
operators and, where the job maintains a table, writes a new version of it
under the shared working folder before returning the result.
"""
