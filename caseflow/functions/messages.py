"""JSON work-item messages: the queue payload ``{"vocMasterId": ..., "vocNo": ...}``.

Decoding runs in the JVM through Spark's variant type: ``try_parse_json`` gives null for
text that is not JSON, and ``schema_of_variant`` tells a JSON object from other values
and a string member from a number, object or JSON null. The parser stops after the first
complete value, so an object text must also end with its closing brace (trailing white
space allowed); text after the object makes the payload invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.predicates import c, uuid_key

ID_KEY = "vocMasterId"
NUMBER_KEY = "vocNo"


def encode_work_item(case_id: str | Column = "id", voc_no: str | Column = "voc_no") -> Column:
    """Compact JSON ``{"vocMasterId":id,"vocNo":voc_no}``, keys in that order, nulls kept."""
    return encode_json({ID_KEY: case_id, NUMBER_KEY: voc_no})


def encode_json(fields: dict[str, str | Column]) -> Column:
    """Compact JSON object of the given fields, keys in the given order, nulls kept."""
    return F.to_json(F.struct(*[c(col).alias(key) for key, col in fields.items()]),
                     {"ignoreNullFields": "false"})


def decode_json(text: str | Column, schema: str) -> Column:
    """The inverse of ``encode_json`` for a DDL ``schema`` such as ``'a STRING, b INT'``;
    text that is not a JSON object gives null."""
    return F.from_json(c(text), schema, {"mode": "PERMISSIVE"})


def with_decoded(df: DataFrame, payload: str = "payload", out: str = "_d") -> DataFrame:
    """Add a struct column ``out`` with the decoded payload.

    Fields: ``parse_ok`` (the text is a JSON object), ``voc_master_id`` and ``voc_no``
    (string members unchanged, else null), ``id_kind`` (the JSON type of the id member,
    null when missing), and ``case_id`` (the id lower-cased when it is a UUID in either
    case, else null).

    The text is parsed once into a variant column and the members are read from it in a
    later projection; Spark does not merge projections when that would repeat a costly
    expression, so each payload is parsed a single time.
    """
    # As the first element of an array that ends with its own digest, a payload can neither
    # close the array early nor bring text behind the object.
    parsed = df.withColumn("_variant", F.try_parse_json(
        F.concat(F.lit("["), payload, F.lit(',"'), F.md5(payload), F.lit('"]'))))
    members = parsed.select(
        "*",
        F.variant_get("_variant", f"$[0].{ID_KEY}", "variant").alias("_id_member"),
        F.variant_get("_variant", f"$[0].{NUMBER_KEY}", "variant").alias("_no_member"),
        F.coalesce(F.schema_of_variant(F.variant_get("_variant", "$[0]", "variant")).startswith("OBJECT<")
                   & (F.try_variant_get("_variant", "$[1]", "string") == F.md5(payload)), F.lit(False))
        .alias("_is_object"))
    id_kind = F.schema_of_variant("_id_member")
    id_text = F.when(F.col("_is_object") & (id_kind == "STRING"),
                     F.variant_get("_id_member", "$", "string"))
    no_text = F.when(F.col("_is_object") & (F.schema_of_variant("_no_member") == "STRING"),
                     F.variant_get("_no_member", "$", "string"))
    decoded = members.withColumn("_id_text", id_text).withColumn(out, F.struct(
        F.col("_is_object").alias("parse_ok"),
        F.col("_id_text").alias("voc_master_id"),
        no_text.alias("voc_no"),
        F.when(F.col("_is_object"), id_kind).alias("id_kind"),
        uuid_key("_id_text").alias("case_id")))
    return decoded.drop("_variant", "_id_member", "_no_member", "_is_object", "_id_text")


def payload_problem(decoded: Column) -> Column:
    """Why a decoded payload cannot name a case, or null when it can.

    'invalid': not a JSON object, or the id is missing, JSON null or ''.
    'malformed': any other id that is not a UUID (blanks around it included).
    """
    missing = (~decoded["parse_ok"]) | decoded["id_kind"].isNull() | (decoded["id_kind"] == "VOID") \
        | (decoded["voc_master_id"] == "")
    return (F.when(F.coalesce(missing, F.lit(False)), F.lit("invalid"))
            .when(decoded["case_id"].isNull(), F.lit("malformed")))
