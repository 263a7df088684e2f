"""Landed JSON pages: one row per page whose ``body`` is a JSON array of request objects.

Each body is parsed once, element by element, into ``array<map<string,string>>``: a map
keeps every field an object carries (so an absent field and a JSON null stay
distinguishable through ``map_keys``), values arrive as text with numbers as plain
decimals, an element that is not an object is null, and a body that is not one JSON
array (truncated, single-quoted, followed by text, ``null``, a bare object) is null. All
of it is per-row work inside one narrow stage; only the field inventory shuffles,
and only after partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestflow.schema import API_FIELDS, REQUIRED_COLUMNS

PAGE_OBJECTS_TYPE = "array<map<string,string>>"


def page_objects(body: str | Column = "body") -> Column:
    """The page's elements, null where not an object; null when the body is not a JSON array.

    The parser stops after the first value, so the body is parsed as the only element of
    an array: text behind it makes that array invalid.
    """
    wrapped = F.concat(F.lit("["), F.col(body) if isinstance(body, str) else body, F.lit("]"))
    only = F.try_variant_get(F.try_parse_json(wrapped), "$", "array<variant>")
    elements = F.when(F.size(only) == 1, F.try_variant_get(only[0], "$", "array<variant>"))
    is_object = lambda e: F.schema_of_variant(e).startswith("OBJECT")
    return F.transform(elements, lambda e: F.when(is_object(e), F.try_variant_get(e, "$", "map<string,string>")))


def given(objects: Column) -> Column:
    """The page's elements without those that are not objects."""
    return F.filter(objects, lambda m: m.isNotNull())


def carried_fields(objects: Column) -> Column:
    """Distinct field names carried by at least one object of the page."""
    return F.array_distinct(F.flatten(F.transform(given(objects), lambda m: F.map_keys(m))))


def missing_fields_of(objects: Column, required: Iterable[str] = REQUIRED_COLUMNS) -> Column:
    """Required field names that no object of the page carries."""
    return F.array_except(F.array(*[F.lit(c) for c in required]), carried_fields(objects))


def with_page_status(pages: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Add ``objects``, ``is_valid``, ``n_records``, ``is_empty`` and ``missing_fields``.

    Any JSON array is valid, even one whose elements are not objects.
    """
    return (
        pages.withColumn("objects", page_objects("body"))
        .withColumn("is_valid", F.col("objects").isNotNull())
        .withColumn("n_records", F.when(F.col("is_valid"), F.size("objects")).cast("bigint"))
        .withColumn("is_empty", F.col("is_valid") & (F.col("n_records") == 0))
        .withColumn(
            "missing_fields",
            F.when(F.col("is_valid") & ~F.col("is_empty"), missing_fields_of(F.col("objects"), required)),
        )
    )


def page_status(pages: DataFrame) -> DataFrame:
    """Per page: whether the body is a valid batch and whether it is empty (to be skipped)."""
    return with_page_status(pages).select("page_id", "batch_date", "is_valid", "n_records", "is_empty")


def missing_required(pages: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per (valid non-empty page, required field that none of its objects carries)."""
    return (
        with_page_status(pages, required)
        .where(F.size("missing_fields") > 0)
        .select("page_id", "batch_date", F.explode("missing_fields").alias("missing_field"))
    )


def quarantine_reason(status: DataFrame) -> Column:
    """``invalid_json``, ``missing_field`` or null; expects the columns of ``with_page_status``."""
    return F.when(~F.col("is_valid"), F.lit("invalid_json")).when(
        F.size("missing_fields") > 0, F.lit("missing_field")
    )


def quarantined_pages(pages: DataFrame, keep_body: bool = False) -> DataFrame:
    """Pages set aside whole: bodies that are not JSON arrays and non-empty pages missing a field."""
    status = with_page_status(pages).withColumn("reason", quarantine_reason(pages))
    cols = ["page_id", "batch_date", "reason"] + (["landed_at", "body"] if keep_body else [])
    return status.where(F.col("reason").isNotNull()).select(*cols)


def explode_records(pages: DataFrame, fields: Iterable[str] = API_FIELDS,
                    keep: Iterable[str] = ("page_id",), objects: str | None = None, names: str | None = None) -> DataFrame:
    """One row per object of each valid page, at its 0-based ``position``, fields as text.

    An absent field and a JSON null both give null; ``names`` adds a column of the field
    names that the object carries, null or not. Other fields are ignored; array
    elements that are not objects give no row.
    """
    objects_col = F.col(objects) if objects else page_objects("body")
    exploded = pages.select(*keep, F.posexplode(objects_col).alias("position", "_obj"))
    return exploded.where(F.col("_obj").isNotNull()).select(
        *keep,
        F.col("position").cast("int").alias("position"),
        *[F.col("_obj").getItem(f).alias(f) for f in fields],
        *([F.map_keys("_obj").alias(names)] if names else []),
    )


def field_inventory(pages: DataFrame) -> DataFrame:
    """Per field name: objects carrying it, and the first and last batch dates it appears in."""
    fields = pages.select(
        "batch_date", F.explode(F.transform(given(page_objects("body")), lambda m: F.map_keys(m))).alias("_keys")
    ).select("batch_date", F.explode("_keys").alias("field_name"))
    return fields.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.min("batch_date").alias("first_batch_date"),
        F.max("batch_date").alias("last_batch_date"),
    )


def json_type(value: Column) -> Column:
    """``array``, ``boolean``, ``number``, ``object``, ``string``, or null for a JSON null."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.when(name == "VOID", None).when(name.isin("ARRAY", "BOOLEAN", "OBJECT", "STRING"), F.lower(name)).otherwise("number")


def field_types(pages: DataFrame) -> DataFrame:
    """``page_id, landed_at, field_name, types``: the JSON types of each field on each valid page, sorted and comma-joined."""
    elements = F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")
    fields = F.flatten(F.transform(F.when(page_objects("body").isNotNull(), elements), object_fields))
    typed = F.array_distinct(F.transform(fields, lambda f: F.struct(f.key.alias("field_name"), json_type(f.value).alias("type"))))
    return (
        pages.select("page_id", "landed_at", F.inline(typed)).where(F.col("type").isNotNull())
        .groupBy("page_id", "landed_at", "field_name").agg(F.array_join(F.array_sort(F.collect_list("type")), ",").alias("types"))
    )


def object_fields(element: Column) -> Column:
    """Fields and values of an array element; none if it isn't an object."""
    is_object = F.schema_of_variant(element).startswith("OBJECT")
    fields = F.map_entries(F.when(is_object, F.try_variant_get(element, "$", "map<string,variant>")))
    return F.coalesce(fields, F.array().cast("array<struct<key:string,value:variant>>"))


def type_changes(pages: DataFrame) -> DataFrame:
    """``field_name, page_id, old_types, new_types`` for pages on which a field's types differ from before.

    The page before is the last one, by ``landed_at`` and ``page_id``, on which the field has
    a type. It is looked up within the hour first. Only an hour's first page of a field needs an earlier hour,
    so no task ever gets all pages of a field.
    """
    order = ["landed_at", "page_id"]
    types = field_types(pages).withColumn("hour", F.date_trunc("hour", "landed_at"))
    in_hour = Window.partitionBy("field_name", "hour").orderBy(*order)
    before = types.withColumn("old_types", F.lag("types").over(in_hour))
    last = types.groupBy("field_name", "hour").agg(F.max_by("types", F.struct(*order)).alias("types"))
    hours = last.select("field_name", "hour", F.lag("types").over(Window.partitionBy("field_name").orderBy("hour")).alias("earlier"))
    compared = before.join(hours, ["field_name", "hour"]).withColumn("old_types", F.coalesce("old_types", "earlier"))
    return compared.where(F.col("old_types") != F.col("types")).select("field_name", "page_id", "old_types", F.col("types").alias("new_types"))
