"""JSON handling on the VARIANT type.

Landed bodies are parsed once into a VARIANT, which keeps each value's JSON type. That lets a
projection tell the integer ``12`` from the string ``"12"`` and reject the record instead of
silently converting it, all inside whole-stage codegen without a Python UDF.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# schema_of_variant names every JSON integer that fits 64 bits BIGINT and a JSON null VOID.
INTEGER_TYPE = "BIGINT"
NULL_TYPE = "VOID"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def allow_repeated_keys(df: DataFrame) -> DataFrame:
    """Let the session parse objects that repeat a key, whose last value counts.

    Otherwise one such object makes its whole page unreadable.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_object(text: Column | str) -> Column:
    """VARIANT of a JSON object text; NULL for invalid JSON or any other top-level value."""
    t = _c(text)
    return F.when(t.rlike(r"^\s*\{"), F.try_parse_json(t))


def field(v: Column | str, name: str) -> Column:
    """The top-level field ``name`` of a variant object as a variant (NULL when absent)."""
    return F.variant_get(_c(v), f"$.{name}", "variant")


def json_type(v: Column | str, name: str) -> Column:
    """JSON type name of a top-level field: BIGINT, STRING, VOID (null), OBJECT<...>; NULL if absent."""
    return F.schema_of_variant(field(v, name))


def is_bad_integer(v: Column | str, name: str) -> Column:
    """True when the field is present, not null and not a 64-bit JSON integer."""
    t = json_type(v, name)
    return t.isNotNull() & ~t.isin(INTEGER_TYPE, NULL_TYPE)


def typed_int(v: Column | str, name: str) -> Column:
    """The field as a long when it is a JSON integer, else NULL (never a converted string)."""
    return F.when(json_type(v, name) == INTEGER_TYPE, F.variant_get(_c(v), f"$.{name}", "bigint"))


def typed_text(v: Column | str, name: str) -> Column:
    """The field's text: a string as is, a number as its digits; NULL when absent or null."""
    return F.try_variant_get(_c(v), f"$.{name}", "string")
