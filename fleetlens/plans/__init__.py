"""End-to-end jobs over a folder of landed tables.

Each job takes ``(spark, folder)`` (plus optional parameters), reads the
tables it needs from ``folder``, and returns a DataFrame.  Jobs whose result is
a stored table write it (and any quarantine or state side output) below a
fresh run folder of the shared checkpoint directory, then return the stored
table, so the caller reads what was written.
"""
