"""JSON helpers for nested payloads stored as text.

Every leaf is parsed as a string and cast afterwards: a JSON number and a
quoted digit string then read the same, and a bad value becomes NULL instead
of failing the whole document. Only text that starts with ``[`` is parsed as
an array, because ``from_json`` would otherwise wrap a bare object as a
one-element array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def _struct(*names: str, **nested) -> StructType:
    fields = [StructField(n, StringType()) for n in names]
    fields += [StructField(n, t) for n, t in nested.items()]
    return StructType(fields)


# Element shapes of the nested columns, all leaves as text.
PLAN_DISCIPLINE = _struct("id", "discipline_code", "title", "description", "status")
PLAN_FIELD = _struct("ap_isu_id", "title")
DETAIL_FIELD = _struct("year", "qualification", "field_of_study")
EDITOR = _struct("id", "username", "first_name", "last_name", "email", "isu_number")
UNIT_DISCIPLINE = _struct("id", "title", "discipline_code", editors=ArrayType(EDITOR))
MARKUP_ITEM = _struct("item_id", "item", "level")

# Landed documents. Nested arrays stay raw JSON text here and are parsed
# on their own, so one malformed nested value cannot void its record.
PLAN_RECORD = _struct("id", "academic_plan_in_field_of_study", "wp_in_academic_plan")
PLAN_PAGE = _struct("count", "next", "previous", results=ArrayType(PLAN_RECORD))
UNIT_RECORD = _struct("id", "title", "work_programs")
DETAIL_DOCUMENT = _struct("id", "ap_isu_id", "on_check", "laboriousness",
                          "academic_plan_in_field_of_study", "title")

_ARRAY_TEXT = r"^\s*\["
_OBJECT_TEXT = r"^\s*\{"


def parse_array(text: Column | str, element: StructType) -> Column:
    """Parse JSON text as an array of ``element``; NULL unless it is an array.

    An element of another kind, such as a number, becomes NULL and keeps its
    place. Spark gives up a whole array for one such element, so only arrays that
    fail at once are parsed again, element by element.
    """
    text = F.col(text) if isinstance(text, str) else text
    one_by_one = F.transform(F.from_json(text, ArrayType(StringType())),
                             lambda e: F.when(e.rlike(_OBJECT_TEXT), F.from_json(e, element)))
    return F.when(text.rlike(_ARRAY_TEXT),
                  F.coalesce(F.from_json(text, ArrayType(element)), one_by_one))


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Parse JSON text as one object; NULL unless it is an object."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_OBJECT_TEXT), F.from_json(text, schema))


def as_bigint(text: Column | str) -> Column:
    """Integer value of a JSON leaf read as text (digit strings accepted), else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return text.try_cast("bigint")


def as_int(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return text.try_cast("int")


def element_count(array: Column | str) -> Column:
    """Number of elements of an array column; NULL for a NULL array.

    Unlike ``size``, the result does not depend on the legacy setting that
    turns a NULL array into -1 when ANSI mode is off.
    """
    array = F.col(array) if isinstance(array, str) else array
    return F.when(array.isNotNull(), F.size(array))


def array_length(text: Column | str) -> Column:
    """Number of elements of a JSON array held as text; NULL for anything else."""
    text = F.col(text) if isinstance(text, str) else text
    return F.json_array_length(text)


def canonical_json(text: Column | str) -> Column:
    """JSON text rewritten so equal values compare equal.

    Object keys are sorted and spacing and escapes normalised, while array
    order and the difference between a number and a string are kept. NULL
    stays NULL; text that is not JSON is kept as it is, so it equals only
    itself.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def serialize_nested(value: Column | str) -> Column:
    """Nested (struct, array or map) value as JSON text; NULL stays NULL.

    NULL fields are written out rather than dropped, so two values that
    differ only in a NULL field still serialise differently.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.to_json(value, {"ignoreNullFields": "false"})
