"""quire: profile and trim large collections of PDF files with Apache Spark.

Each landed file becomes one row holding its size, its page count and,
optionally, where a copy cut to its first N pages was written.  Bad files
become error rows instead of failing the job.  The same DataFrame operators
run over a batch listing, a table of paths, or a checkpointed file stream.
"""

__version__ = "0.1.0"
