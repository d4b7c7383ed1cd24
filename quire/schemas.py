"""Schemas shared by every job: the file listing and the result table."""

from pyspark.sql import types as T

# What a binary-file scan yields: one row per file version.
LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("modificationTime", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
])

# The per-file profile record, in output order.
PROFILE_FIELDS = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("total_pages", T.IntegerType(), True),
    T.StructField("trimmed", T.BooleanType(), True),
    T.StructField("trimmed_path", T.StringType(), True),
    T.StructField("pages_after_trim", T.IntegerType(), True),
    T.StructField("error", T.StringType(), True),
])

# One row per file version in the result ("inventory") table.
RESULT_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType(), True),
     T.StructField("modificationTime", T.TimestampType(), True)]
    + list(PROFILE_FIELDS.fields)
)
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]

# Error texts the jobs produce; downstream reports group on the part before ':'.
NOT_PDF_ERROR = "Path is not a PDF file."
NOT_FOUND_PREFIX = "PDF not found: "
UNREADABLE_PREFIX = "Unreadable PDF"
TOO_LARGE_PREFIX = "File too large"
COPY_FAILED_PREFIX = "Copy failed"

MODES = ("profile", "profile_and_trim")
