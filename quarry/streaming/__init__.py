"""Structured Streaming jobs over files landing in a folder.

Line files arrive as Parquet line tables (``quarry.sources.lines.LINE_SCHEMA``) and
trade files as Parquet trade rows. Every job keeps its progress in a checkpoint folder,
so a stopped job resumes where it left off: appended outputs use Spark's file sink
(exactly-once through its commit log), and tables that results are merged into have one
partition for each micro-batch (``quarry.sources.stored``), which a replayed batch
replaces.
"""
