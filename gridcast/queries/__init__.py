"""Named queries over a folder of input tables, all using the default settings.

Each query takes a session and the folder and returns a DataFrame. Queries that run a job write to a
new scratch folder; call the job directly to keep its output. The ``sql`` folder holds reference
implementations in DuckDB SQL, used to verify the results independently.
"""
