"""Batch jobs and reports, one function per job.

Every public job function takes ``(spark, base_dir)`` -- the folder holding
the raw tables -- and returns a DataFrame; jobs that publish a table also take
a target folder.
"""
