"""Structured Streaming forms of the batch jobs.

Sources are folders of Parquet files read with a declared schema; each run
processes what is available in several micro-batches (``maxFilesPerTrigger``)
and keeps its progress in a checkpoint folder, so a rerun with the same
checkpoint resumes where the last one stopped.
"""
