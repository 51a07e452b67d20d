"""Jobs: each reads extracted tables from a folder, runs operators and writers, and
returns a DataFrame of its result.  Expected-result SQL for a job, where its result can be
stated in SQL, sits beside it as a module constant (DuckDB dialect, over views named
after the extracted tables)."""
