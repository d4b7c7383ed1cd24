"""Checking submitted job settings before any job starts.

Settings arrive as typed by users (a form, a table of submissions).  Each
rule is a native expression, so a whole table of submissions is checked in
one pass; :func:`check_settings` applies the same rules to one submission in
plain Python before a job is launched.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.joins import skew_safe_lookup

# Unicode decimal digits of every script, mapped to ASCII, built from the
# Unicode database so that a page limit typed as '３' reads as 3.
_DIGITS_FROM = "".join(chr(c) for c in range(0x110000)
                       if unicodedata.category(chr(c)) == "Nd" and not "0" <= chr(c) <= "9")
_DIGITS_TO = "".join(str(unicodedata.decimal(ch)) for ch in _DIGITS_FROM)

_BLANK = r"(?U)^\s*$"
_NUMBER = r"(?U)^\s*[+-]?\d+\s*$"
_TRIM = r"(?U)^\s+|\s+$"


def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(_BLANK)


def _strip_slashes(c: Column) -> Column:
    return F.regexp_replace(c, "/+$", "")


def page_limit_text(c: Column) -> Column:
    """The page limit as canonical ASCII digits with its sign ('-' kept),
    NULL when it is not an integer; no overflow for long inputs."""
    ascii_ = F.translate(F.regexp_replace(c, _TRIM, ""), _DIGITS_FROM, _DIGITS_TO)
    sign = F.when(ascii_.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(ascii_, r"^[+-]", ""), "^0+(?=.)", "")
    return F.when(c.rlike(_NUMBER), F.concat(sign, digits))


def settings_reason(table_name="table_name", source="source", dest="dest",
                    subfolder="subfolder", mode="mode", trim_to_pages="trim_to_pages") -> Column:
    """The first rule a submission breaks, NULL when it breaks none."""
    t, s, d = F.col(table_name), F.col(source), F.col(dest)
    sub, m, n = F.col(subfolder), F.col(mode), F.col(trim_to_pages)
    canon = page_limit_text(n)
    below_one = canon.startswith("-") | (canon == F.lit("0"))
    trim_mode = m == F.lit("profile_and_trim")
    s_clean, d_clean = _strip_slashes(s), _strip_slashes(d)
    inside = (d_clean == s_clean) | d_clean.startswith(F.concat(s_clean, F.lit("/")))
    outside = sub.startswith("/") | F.array_contains(F.split(sub, "/"), "..")
    return (F.when(_blank(t), F.lit("missing table_name"))
            .when(_blank(s), F.lit("missing source"))
            .when(m.isNull() | ~m.isin("profile", "profile_and_trim"), F.lit("invalid mode"))
            .when(canon.isNull(), F.lit("invalid trim_to_pages"))
            .when(below_one, F.lit("trim_to_pages below 1"))
            .when(trim_mode & _blank(d), F.lit("missing dest"))
            .when(trim_mode & inside, F.lit("dest inside source"))
            .when(trim_mode & F.coalesce(outside, F.lit(False)), F.lit("subfolder outside dest")))


def validate_settings(settings: DataFrame, id_col: str = "setting_id") -> DataFrame:
    """One row per submission: ``valid`` and the first broken rule."""
    reason = settings_reason()
    return settings.select(F.col(id_col), reason.isNull().alias("valid"), reason.alias("reason"))


def settings_mismatch(settings: DataFrame, id_col: str = "setting_id") -> DataFrame:
    """Accept or refuse each valid submission against its checkpoint.

    A checkpoint is (table name without surrounding white space, version).
    Its first submission (by ``id_col``) fixes the mode and, for trimming,
    the page limit; later ones are accepted only with the same settings.
    The first settings per checkpoint come from a ``min_by`` aggregate that
    combines map-side, and are attached with a skew-safe lookup, so one busy
    checkpoint never lands on a single task.
    """
    valid = settings.where(settings_reason().isNull())
    keyed = valid.select(
        F.col(id_col),
        F.regexp_replace(F.col("table_name"), _TRIM, "").alias("_table"),
        F.coalesce(F.col("version").cast("string"), F.lit("\u0000null")).alias("_version"),
        F.concat_ws("|", F.col("mode"),
                    F.when(F.col("mode") == "profile_and_trim",
                           page_limit_text(F.col("trim_to_pages")))).alias("_settings"))
    keyed = keyed.withColumn("_ckpt", F.concat_ws("\u0000", "_table", "_version"))
    first = (keyed.groupBy("_ckpt")
             .agg(F.min_by("_settings", F.col(id_col)).alias("_first")))
    joined = skew_safe_lookup(keyed, first, "_ckpt", "left")
    return joined.select(F.col(id_col), (F.col("_settings") == F.col("_first")).alias("accepted"))


def accepted_jobs(settings: DataFrame, id_col: str = "setting_id") -> DataFrame:
    """The submissions that may run, in the form that jobs need.

    Columns: ``id_col``, ``table_name`` without surrounding white space,
    ``version``, ``source``, and for trimming jobs ``dest`` with its subfolder
    and ``max_pages``; both are NULL for jobs that only profile.
    """
    may_run = settings_mismatch(settings, id_col).where("accepted").select(id_col)
    trims = F.col("mode") == "profile_and_trim"
    subfolder = _strip_slashes(F.coalesce("subfolder", F.lit("")))
    digits = F.regexp_replace(page_limit_text(F.col("trim_to_pages")), r"^\+", "")
    # no file has a billion pages, so longer numbers all mean the same
    pages = F.when(F.length(digits) > 9, F.lit(10 ** 9)).otherwise(digits.try_cast("int"))
    return settings.join(may_run, id_col, "left_semi").select(
        id_col, F.regexp_replace("table_name", _TRIM, "").alias("table_name"), "version",
        _strip_slashes(F.col("source")).alias("source"),
        F.when(trims, F.concat(_strip_slashes(F.col("dest")), F.when(subfolder == "", "").otherwise(
            F.concat(F.lit("/"), subfolder)))).alias("dest"),
        F.when(trims, pages).alias("max_pages"))


# -- one submission in plain Python (used before launching a job) ----------

def _py_blank(v) -> bool:
    return v is None or str(v).strip() == ""


def parse_page_limit(text) -> int | None:
    if text is None:
        return None
    if isinstance(text, int) and not isinstance(text, bool):
        return text
    m = re.fullmatch(r"\s*([+-]?)(\d+)\s*", str(text))
    if not m:
        return None
    return int(m.group(1) + m.group(2))


def check_settings(table_name, source, mode, trim_to_pages=10, dest=None, subfolder=None):
    """Raise ``ValueError`` naming the first broken rule; return N otherwise."""
    if _py_blank(table_name):
        raise ValueError("missing table_name")
    if _py_blank(source):
        raise ValueError("missing source")
    if mode not in ("profile", "profile_and_trim"):
        raise ValueError("invalid mode")
    n = parse_page_limit(trim_to_pages)
    if n is None:
        raise ValueError("invalid trim_to_pages")
    if n < 1:
        raise ValueError("trim_to_pages below 1")
    if mode == "profile_and_trim":
        if _py_blank(dest):
            raise ValueError("missing dest")
        s, d = str(source).rstrip("/"), str(dest).rstrip("/")
        if d == s or d.startswith(s + "/"):
            raise ValueError("dest inside source")
        if subfolder and (subfolder.startswith("/") or ".." in subfolder.split("/")):
            raise ValueError("subfolder outside dest")
    return n
