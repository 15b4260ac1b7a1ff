"""Decoding of stored event lookup responses.

A response body should be ``{"event": [{"idEvent": ..., "strPostponed": ...}, ...]}``.
Bodies are parsed once into Spark's variant type, so a missing key (SQL
null) is told apart from a JSON null, and a non-array ``event`` from an
array.  Error codes follow the reconciler's log: ``J`` for a body that is not
JSON, ``K`` for a missing key, ``T`` for a null or non-array ``event``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parsed(body: Column | str) -> Column:
    """The body as a variant; null unless the whole text is one JSON value.

    Spark's parser stops after the first value and ignores what follows.  A
    text that also parses inside an object and inside an array, with something
    behind it, has nothing to ignore.
    """
    body = F.col(body) if isinstance(body, str) else body
    inside_object = F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit(',"end":1}')))
    inside_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return F.when(inside_object.isNotNull() & inside_array.isNotNull(), F.try_parse_json(body))


def parsed_body(rows: DataFrame, column: str = "body") -> Column:
    """The JSON of a text column, in a session that lets objects repeat a key (the last one counts)."""
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return parsed(column)


def event_value(doc: Column) -> Column:
    """The ``event`` value as a variant: SQL null when the key (or an object) is missing."""
    return F.try_variant_get(doc, "$.event", "variant")


def event_array(doc: Column) -> Column:
    """The ``event`` value as an array of variants; null unless it is a JSON array."""
    return F.try_variant_get(doc, "$.event", "array<variant>")


def element_id(e: Column) -> Column:
    return F.try_variant_get(e, "$.idEvent", "string")


def element_postponed(e: Column) -> Column:
    return F.try_variant_get(e, "$.strPostponed", "string")


def element_is_bad(e: Column) -> Column:
    """An element the reconciler rejects: no strPostponed, or no idEvent while not postponed."""
    lacks_flag = F.try_variant_get(e, "$.strPostponed", "variant").isNull()
    lacks_id = F.try_variant_get(e, "$.idEvent", "variant").isNull()
    return lacks_flag | (lacks_id & ~element_postponed(e).eqNullSafe("yes"))


def body_error(doc: Column) -> Column:
    """Error code of the whole body before looking at elements: J, K, T or null."""
    value = event_value(doc)
    return (
        F.when(doc.isNull(), "J")
        .when(value.isNull(), "K")
        .when(F.is_variant_null(value) | event_array(doc).isNull(), "T")
    )


def items(doc: Column) -> Column:
    """The ``event`` elements as structs (pos, id_event, postponed, bad), in array order."""
    return F.transform(
        event_array(doc),
        lambda e, i: F.struct(
            i.alias("pos"), element_id(e).alias("id_event"), element_postponed(e).alias("postponed"),
            element_is_bad(e).alias("bad"),
        ),
    )
