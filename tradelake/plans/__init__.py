"""Named queries: each end-to-end job and analysis as a function that returns a DataFrame.

Every query takes a session and a directory containing a snapshot of a lake's inputs. Queries that write
create a new lake under ``spark.checkpoint.dir`` and return the data read back from it, so a job can be tested
on real inputs without modifying a real lake. The analyses in ``reports``, ``audits`` and ``estimates`` also
accept a ``Lake`` instead of the directory, in which case they read its existing silver and gold tables.
"""
