"""Batch jobs.

Every job takes a SparkSession and the input table directory, and returns its result as a DataFrame. Jobs
that persist tables also take `store_dir`. Reusing a store directory resumes from its existing state; if it
is omitted, the job creates a new store in the shared directory.
"""
