"""Reading the write-request log.

A request has a route, a caller (actor_id, actor_role), a path parameter
(target_id) and a JSON body. The body is parsed once into a map of field text,
so every field check is a JVM-side map lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Routes of the write API.
REGISTER = "POST /auth/register"
BOOK = "POST /appointments"
PATCH_APPOINTMENT = "PATCH /appointments/:id"
SET_STATUS = "PATCH /appointments/:id/status"
CANCEL = "DELETE /appointments/:id"
CREATE_RECORD = "POST /records"
UPDATE_RECORD = "PUT /records/:id"
DELETE_RECORD = "DELETE /records/:id"
UPDATE_PROFILE = "PUT /settings/profile"
DELETE_ACCOUNT = "DELETE /settings/account"
TOGGLE_USER = "PATCH /admin/users/:id/toggle"
MARK_READ = "PATCH /notifications/:id/read"
MARK_ALL_READ = "PATCH /notifications/read-all"
PUT_SETTING = "PUT /admin/settings/:key"

# Routes whose path parameter is a numeric row id.
NUMERIC_TARGET_ROUTES = (PATCH_APPOINTMENT, SET_STATUS, CANCEL, UPDATE_RECORD, DELETE_RECORD, MARK_READ)

UUID_SHAPE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"


def body_map(body: Column | str = "body") -> Column:
    """The body as map<string,string>; null when it is not a JSON object.

    Numbers keep their JSON text ('30'); JSON null gives a null value. The body is read as
    the only element of an array, so that text after the object makes it malformed. Of a repeated field, the last value counts.
    """
    b = F.col(body) if isinstance(body, str) else body
    read = F.from_json(F.concat(F.lit("["), b, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    # As a lambda's argument, the result is computed once; as a plain expression, it would be at every use.
    only = F.transform(F.array(read), lambda r: F.when(F.size(r) == 1, _last_of_each(r[0])))[0]
    return F.when(b.rlike(r"^\s*\{"), only)


def _last_of_each(m: Column) -> Column:
    """The map without values that a later one of the same key replaces."""
    names = F.map_keys(m)
    last = F.filter(F.map_entries(m), lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    return F.when(F.size(F.array_distinct(names)) == F.size(names), m).otherwise(F.map_from_entries(last))


def field(m: Column, name: str) -> Column:
    """A body field's text; absent, null and '' all give null."""
    v = m.getItem(name)
    return F.when(v != "", v)


def has_key(m: Column, name: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(name)), F.lit(False))


def is_uuid(c: Column | str) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(x.rlike(UUID_SHAPE), F.lit(False))


def target_int(c: Column | str = "target_id") -> Column:
    """The path parameter as a bigint when it is a base-10 integer, else null."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.rlike(INTEGER_SHAPE), x.try_cast("bigint"))


def given(name: str) -> Column:
    """The text of a patch field that counts as given: not absent, null, '' or the number 0."""
    text = F.col("b").getItem(name)
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("body"), f"$.{name}", "variant"))
    return F.when((text != "") & ((text != "0") | (F.coalesce(kind, F.lit("STRING")) == "STRING")), text)
