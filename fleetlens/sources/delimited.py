"""Delimited text export and import (bulk copy), lossless by construction.

Export writes CSV with a chosen field and row terminator and no header. A null is
written as the marker ``\\N``. A value that looks like a marker gets one more backslash
in front, which the import takes away again. With quoting on (the default) every text
value is quoted, so spaces, terminators and line breaks inside values survive. Without
quoting, an empty string has a marker too (``\\E``), but nothing can mark a terminator
inside a value, so the job checks first and fails rather than write an ambiguous file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.numbering import ordinal
from fleetlens.session import checkpoint_root

UNQUOTED_NULL, UNQUOTED_EMPTY = "\\N", "\\E"


def _options(field_term: str, row_term: str, quoting: bool) -> dict:
    opts = {"sep": field_term, "lineSep": row_term, "header": "false",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "encoding": "UTF-8"}
    if quoting:
        opts.update({"quote": '"', "escape": '"', "quoteAll": "true",
                     "nullValue": UNQUOTED_NULL, "emptyValue": '""', "multiLine": "true"})
    else:
        opts.update({"quote": "\u0000", "escape": "\u0000", "nullValue": UNQUOTED_NULL,
                     "emptyValue": ""})
    return opts


def _texts(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _unwritable(df: DataFrame, field_term: str, row_term: str) -> DataFrame:
    """Rows holding a value that the chosen text form cannot represent."""
    bad = [F.col(c).contains(field_term) | F.col(c).contains(row_term) for c in _texts(df)]
    if not bad:
        return df.limit(0)
    return df.where(reduce(lambda a, b: a | b, bad))


def bulk_export(df: DataFrame, path: str, field_term: str = "\t", row_term: str = "\n",
                quoting: bool = True) -> None:
    """Write ``df`` as delimited text files without a header."""
    if not quoting and _unwritable(df, field_term, row_term).limit(1).count() > 0:
        raise ValueError("a value contains a terminator and cannot be written losslessly without quoting")
    marked = {c: F.regexp_replace(c, r"^(\\+[NE])\z", r"\\$1") for c in _texts(df)}
    if not quoting:
        marked = {c: F.when(F.col(c) == "", UNQUOTED_EMPTY).otherwise(x) for c, x in marked.items()}
    df.withColumns(marked).write.mode("errorifexists").options(**_options(field_term, row_term, quoting)).csv(path)


def bulk_import(spark: SparkSession, path: str, schema: T.StructType | str,
                field_term: str = "\t", row_term: str = "\n", quoting: bool = True) -> DataFrame:
    """Read delimited text files (as written by ``bulk_export``) into a declared schema."""
    opts = _options(field_term, row_term, quoting)
    opts["mode"] = "FAILFAST"
    if quoting:
        opts["emptyValue"] = ""
    rows = spark.read.schema(schema).options(**opts).csv(path)
    return rows.withColumns({c: F.when(F.col(c) == UNQUOTED_EMPTY, "").otherwise(
        F.regexp_replace(c, r"^\\(\\+[NE])\z", "$1")) for c in _texts(rows)})


def split_rejects(spark: SparkSession, path: str, schema: T.StructType, key: str,
                  field_term: str = "\t") -> DataFrame:
    """Every input line with its number, whether it loads, its key and the reject reason."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("__f"),
        F.col("_metadata.file_block_start").alias("__b"),
        F.monotonically_increasing_id().alias("__m"))
    numbered = ordinal(lines, [F.col("__f"), F.col("__b"), F.col("__m")], "line_no")
    parts = F.split("value", _regex_literal(field_term), -1)
    n = len(schema.fields)
    key_type = schema[key].dataType
    key_pos = schema.fieldNames().index(key)
    parsed_key = F.get(parts, key_pos).try_cast(key_type)
    reason = (F.when(F.size(parts) != n, "field count")
               .when(parsed_key.isNull(), f"bad {key}"))
    typed = [F.get(parts, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return numbered.select("line_no", reason.isNull().alias("accepted"),
                           F.when(reason.isNull(), parsed_key).alias(key), reason.alias("reason"),
                           F.struct(*typed).alias("row"), "value")


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


def bulk_import_rejects(spark: SparkSession, path: str, schema: T.StructType, key: str,
                        max_errors: int | None, target: str, reject_folder: str,
                        field_term: str = "\t") -> DataFrame:
    """Load good lines into ``target`` and rejected ones (with reasons) into ``reject_folder``.

    The job fails, writing nothing, when more than ``max_errors`` lines are rejected;
    ``None`` allows any number.
    """
    checked = split_rejects(spark, path, schema, key, field_term)
    checkpoint_root(spark)
    checked = checked.checkpoint(eager=True)
    rejected = checked.where(~F.col("accepted")).count()
    if max_errors is not None and rejected > max_errors:
        raise ValueError(f"{rejected} rejected lines exceed the maximum of {max_errors}")
    checked.where("accepted").select("row.*").write.mode("errorifexists").parquet(target)
    checked.where(~F.col("accepted")).select("line_no", "reason", "value") \
        .write.mode("errorifexists").parquet(reject_folder)
    return checked.select("line_no", "accepted", key, "reason")
