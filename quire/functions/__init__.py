"""Column expressions: identifiers, path arithmetic and cheap per-file facts.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and costs nothing next to reading the bytes.
"""

from quire.functions.paths import (
    file_id,
    file_size,
    flat_trimmed_path,
    is_pdf,
    normalize_path,
    path_after_root,
    trimmed_path,
    utc_text,
)

__all__ = [
    "file_id", "file_size", "flat_trimmed_path", "is_pdf", "normalize_path",
    "path_after_root", "trimmed_path", "utc_text",
]
