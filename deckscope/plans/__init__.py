"""Jobs: compositions of operators into the loads and reports users run.

Each job module offers functions over DataFrames (or a :class:`Warehouse`) and,
for scheduling, a ``*_job(spark, data_dir)`` entry that reads the landed tables
from ``data_dir`` and returns the result DataFrame."""
