"""Analysis of Bulk API responses, as queries over a table of responses.

A response row holds at least ``batch_id``, ``status`` (HTTP status, null on a
timeout) and ``content`` (the body).  Bodies of status-200 responses are parsed
once into a ``variant`` column; other bodies are never read.

Classes:

* ``bad_response`` - the status is not exactly 200 (201 and null included);
* ``item_errors`` - status 200 and the top-level ``errors`` member is the JSON
  literal ``true`` (the string ``"true"``, null or a missing member are not);
* ``ok`` - every other status-200 response.

A failed item is an element of ``items`` whose action object has a status other
than 201 (200 counts as failed).  The action object is read under whichever of
``create``, ``index``, ``update`` or ``delete`` the element holds; the
``index``-only mode reproduces reports that looked under ``index`` alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ["create", "index", "update", "delete"]
CLASSES = ["ok", "item_errors", "bad_response"]


class BadResponse(RuntimeError):
    """A bulk request was answered with a status other than 200."""


def parsed_body(status: Column | str = "status", content: Column | str = "content", strict: bool = True) -> Column:
    """The body of a status-200 response as a variant; null for any other status.

    With ``strict`` a status-200 body that is not one valid JSON value fails the job.

    Spark's parser ignores text after the first value.  So the body is parsed as
    the first element of an array whose second is the body's own digest, which is
    not found in its place when the body holds anything else.
    """
    s = F.col(status) if isinstance(status, str) else status
    c = F.col(content) if isinstance(content, str) else content
    parse = F.parse_json if strict else F.try_parse_json
    digest = F.sha2(c, 256)
    pair = parse(F.concat(F.lit("["), c, F.lit(',"'), digest, F.lit('"]')))
    whole = F.try_variant_get(pair, "$[1]", "string").eqNullSafe(digest)
    wrong = F.raise_error(F.concat(F.lit("response body is not one JSON value: "), c)) if strict else F.lit(None)
    return F.when(s.eqNullSafe(200) & c.isNotNull(), F.when(whole, F.try_variant_get(pair, "$[0]", "variant")).otherwise(wrong.cast("variant")))


def response_class(status: Column | str, body: Column | str) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    b = F.col(body) if isinstance(body, str) else body
    errors_true = F.to_json(F.try_variant_get(b, "$.errors", "variant")) == F.lit("true")
    return (
        F.when(~s.eqNullSafe(200), F.lit("bad_response"))
        .when(F.coalesce(errors_true, F.lit(False)), F.lit("item_errors"))
        .otherwise(F.lit("ok"))
    )


def with_parsed_body(responses: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``body``, the parsed body of each status-200 response.

    This lets the session's variants repeat a key, and stays so: the bodies are only parsed when the result is computed.
    """
    # JSON allows an object to repeat a key; the last one counts.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses.withColumn("body", parsed_body("status", "content", strict))


def classify_responses(responses: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``body`` (parsed status-200 body) and ``class`` to every response row."""
    return with_parsed_body(responses, strict).withColumn("class", response_class("status", "body"))


def items_of(body: Column | str) -> Column:
    """The ``items`` array of a parsed body as array<variant>; null when absent or not an array."""
    b = F.col(body) if isinstance(body, str) else body
    return F.try_variant_get(b, "$.items", "array<variant>")


def item_action(item: Column, action_mode: str = "any") -> tuple[Column, Column]:
    """(action name, action object) of one item; both null when it has no action key."""
    if action_mode == "index":
        obj = F.try_variant_get(item, "$.index", "variant")
        return F.when(obj.isNotNull(), F.lit("index")), obj
    if action_mode != "any":
        raise ValueError("action_mode must be 'any' or 'index'")
    name = None
    for a in ACTIONS:
        has = F.try_variant_get(item, f"$.{a}", "variant").isNotNull()
        name = F.when(has, F.lit(a)) if name is None else name.when(has, F.lit(a))
    obj = F.coalesce(*[F.try_variant_get(item, f"$.{a}", "variant") for a in ACTIONS])
    return name, obj


def item_status(obj: Column) -> Column:
    return F.try_variant_get(obj, "$.status", "int")


def is_failed_item(item: Column, action_mode: str = "any") -> Column:
    """True for an item whose action object has a status other than 201."""
    _, obj = item_action(item, action_mode)
    st = item_status(obj)
    return st.isNotNull() & (st != F.lit(201))


def failed_items(classified: DataFrame, action_mode: str = "any") -> DataFrame:
    """One row per failed item of the responses classed ``item_errors``.

    Columns: the response's columns except status, content and body, then
    item_pos (0-based), action, the item's status, error (JSON text of the error
    member, null when absent) and error_value (the same as a variant).  Items
    without an action key or a status are skipped.
    """
    keep = [c for c in classified.columns if c not in ("status", "content", "body", "class")]
    # A filter on the class would be pushed below the parsed body and parse every body again.  The outer
    # form gives other responses one row without an item, which the last filter drops.
    items = F.when(F.col("class") == "item_errors", items_of("body"))
    exploded = classified.select(*keep, F.posexplode_outer(items).alias("item_pos", "item"))
    action, obj = item_action(F.col("item"), action_mode)
    status = item_status(obj)
    rows = exploded.select(
        *keep,
        F.col("item_pos").cast("int").alias("item_pos"),
        action.alias("action"),
        status.alias("status"),
        F.to_json(F.try_variant_get(obj, "$.error", "variant")).alias("error"),
        F.try_variant_get(obj, "$.error", "variant").alias("error_value"),
    )
    return rows.where(F.col("status").isNotNull() & (F.col("status") != 201))


def item_errors(failed: DataFrame) -> DataFrame:
    """Failed items with error_type and error_reason taken from their error object."""
    return failed.withColumn("error_type", F.try_variant_get("error_value", "$.type", "string")).withColumn(
        "error_reason", F.try_variant_get("error_value", "$.reason", "string")
    )


def first_bad_response(classified: DataFrame) -> DataFrame:
    """The bad response with the smallest batch_id, then earliest sent_at; no row if none."""
    bad = classified.where(F.col("class") == "bad_response")
    return bad.orderBy("batch_id", "sent_at").limit(1).select("batch_id", "sent_at", "status", "content")


def raise_on_bad_response(classified: DataFrame) -> None:
    """Raise :class:`BadResponse` naming the status and body of the first bad response."""
    rows = first_bad_response(classified).collect()
    if rows:
        r = rows[0]
        raise BadResponse(f"bad bulk response for batch {r['batch_id']}: status {r['status']}, body {r['content']!r}")


def item_counts(body: Column | str, action_mode: str = "any") -> tuple[Column, Column, Column]:
    """(n_failed, n_ok, n_other_failed) over the items of one parsed body, without exploding.

    n_failed counts items whose status is not 201; n_ok those with status 200
    or 201; n_other_failed those with any other status.  Items without a status
    count in none.
    """
    items = items_of(body)

    def status_of(it: Column) -> Column:
        return item_status(item_action(it, action_mode)[1])

    n_failed = F.size(F.filter(items, lambda it: F.coalesce(status_of(it) != 201, F.lit(False))))
    n_ok = F.size(F.filter(items, lambda it: F.coalesce(status_of(it).isin(200, 201), F.lit(False))))
    n_bad = F.size(F.filter(items, lambda it: F.coalesce(~status_of(it).isin(200, 201), F.lit(False))))

    def counted(c: Column) -> Column:
        return F.when(items.isNotNull(), c).otherwise(F.lit(0))

    return counted(n_failed), counted(n_ok), counted(n_bad)
