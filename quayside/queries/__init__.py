"""Ready-made queries. Each takes a session and a data folder and returns a DataFrame.

The data folder is only read. A query that writes does so in a ``Sandbox``, but points the usual catalog names at its
tables, so run it in a session without a shared metastore.

Where a result can be stated in SQL, ``sql/<query>.sql`` states it independently for DuckDB. The tests compare the two.
"""
