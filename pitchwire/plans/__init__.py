"""Named jobs over one data folder: each takes ``(spark, folder, ...)`` and
returns its result DataFrame. Optional keyword parameters have the defaults a
user of the job would expect."""
