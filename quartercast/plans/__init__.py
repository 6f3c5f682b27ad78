"""Reports and refresh jobs that apply the operators to the source tables.

Every report takes a Spark session, the source table directory and optional settings. Jobs that
write tables also take an ``output_dir``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir``. Amounts are returned as doubles but stored as decimals.
"""
