"""Named jobs.  Each job takes a SparkSession and the folder holding the raw
tables, and returns a DataFrame.  Jobs that also persist tables or exports
write them below ``spark.checkpoint.dir`` (see ``cohortlift.config``)."""
