"""Column expressions that parse and validate price requests.

A request body is a JSON object whose ``area``, ``rooms``, ``total_floors``
and ``floor`` are JSON numbers or strings holding a decimal number. The
fields are read as text with ``from_json`` and checked with a pattern, so a
body that is not JSON, a decimal comma, ``nan`` or ``inf`` never reaches the
model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvartal import schemas as S

# Optional sign, digits with an optional '.' part (or a bare fraction), and an
# optional exponent as JSON numbers may carry.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Request field -> model feature.
REQUEST_FIELDS = {
    "area": "total_meters",
    "rooms": "rooms_count",
    "total_floors": "floors_count",
    "floor": "floor",
}
MALFORMED = "malformed"
FLOOR_ABOVE_BUILDING = "floor_above_building"
NEGATIVE_AREA = "negative_area"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_value(text: Column) -> Column:
    """Finite double from decimal text with blanks trimmed; NULL otherwise."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+\z", "")
    value = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value)


def _parsed_body(body: Column | str) -> Column:
    """The fields of a body that is one JSON object and nothing else, NULL for any other.

    The parser ignores what follows a complete value. So the body is parsed as the only
    element of a list and as the only field of an object: what closes the one early is an
    error in the other.
    """
    fields = T.StructType.fromDDL(S.REQUEST_BODY_SCHEMA)
    options = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), _col(body), F.lit("]")), T.ArrayType(fields), options)
    held = F.from_json(F.concat(F.lit('{"body":'), _col(body), F.lit("}")), T.StructType([T.StructField("body", T.StructType(fields.fields[:1]))]), options)
    return F.when((F.size(listed) == 1) & held["body"].isNotNull(), F.get(listed, F.lit(0)))


def parse_request(body: Column | str) -> Column:
    """Struct of the four model features (doubles) parsed from a JSON body.

    A field that is missing, null, empty, not a decimal or not finite is
    NULL; a body that is not a JSON object gives four NULLs.
    """
    parsed = _parsed_body(body)
    return F.struct(
        *[decimal_value(parsed[field]).alias(feature) for field, feature in REQUEST_FIELDS.items()]
    )


def with_request_features(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the four features parsed from ``body`` as double columns.

    Same rules as ``parse_request``, staged over several projections so the
    JSON is parsed once per row and each field is trimmed once.
    """
    out = df.withColumn("_req", _parsed_body(body))
    for field, feature in REQUEST_FIELDS.items():
        out = out.withColumn(f"_txt_{feature}", F.regexp_replace(F.col("_req")[field], r"^\s+|\s+\z", ""))
    for feature in REQUEST_FIELDS.values():
        text = F.col(f"_txt_{feature}")
        out = out.withColumn(f"_num_{feature}", F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))
    temps = ["_req"]
    for feature in REQUEST_FIELDS.values():
        value = F.col(f"_num_{feature}")
        finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
        out = out.withColumn(feature, F.when(finite, value))
        temps += [f"_txt_{feature}", f"_num_{feature}"]
    return out.drop(*temps)


def rejection_reason(features: Column | str) -> Column:
    """First failing check of a parsed request, NULL when it may be scored.

    Order: malformed, then floor above the building, then negative area.
    Nothing else is checked: zero area, floors of 0 or below and any room
    count pass.
    """
    f = _col(features)
    any_missing = F.lit(False)
    for feature in REQUEST_FIELDS.values():
        any_missing = any_missing | f[feature].isNull()
    return (
        F.when(any_missing, F.lit(MALFORMED))
        .when(f["floors_count"] < f["floor"], F.lit(FLOOR_ABOVE_BUILDING))
        .when(f["total_meters"] < 0, F.lit(NEGATIVE_AREA))
    )


def request_status(reason: Column | str) -> Column:
    """'ok' for a request without a rejection reason, 'error' otherwise."""
    return F.when(_col(reason).isNull(), F.lit("ok")).otherwise(F.lit("error"))


def request_outcome(reason: Column | str) -> Column:
    """The reason, or 'ok' for a scorable request (for monitoring counts)."""
    return F.coalesce(_col(reason), F.lit("ok"))
