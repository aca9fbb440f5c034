"""Exported JSON documents: typed reading, rejects and schema discovery.

Each line is parsed once into Spark's VARIANT type. Field kinds are then read
from the variant, so a declared field holding another JSON type (text where a
number or a list is declared, say) is caught exactly, instead of being
coerced or silently nulled as a schema-driven JSON reader would. Field names
are case-sensitive. Undeclared fields never cause a rejection.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import ENTITIES, EXTRACTION_DATE, Entity
from ledgerline.session import stored

MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"

# ISO-8601 date-time text: date, 'T' or space, hours and minutes, optional
# seconds and fraction, optional 'Z' or numeric offset.
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
    r"(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)

# A JSON number and nothing else.
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?\z"

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("DOUBLE", "FLOAT")


def json_path(name: str) -> str:
    return '$["' + name.replace("\\", "\\\\").replace('"', '\\"') + '"]'


def field_value(doc: Column, name: str) -> Column:
    """The variant value of a top-level field; NULL when the field is absent."""
    return F.try_variant_get(doc, json_path(name), "variant")


def single_value(line: Column) -> Column:
    """The one JSON value that a line holds; NULL if it is blank, not valid JSON, or followed by anything else.

    Spark's parser stops after the first value, so that of two documents in
    one line the second would be lost. A mark put behind the line shows
    whether the parser came that far.
    """
    mark = F.xxhash64(line).cast("string")
    marked = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), mark, F.lit('"]')))
    # Inside a lambda the line is parsed once, though its value is used twice.
    whole = F.filter(F.array(marked), lambda x: F.try_variant_get(x, "$[1]", "string") == mark)
    return F.try_variant_get(F.get(whole, F.lit(0)), "$[0]", "variant")


def _kind(value: Column) -> Column:
    """Variant type name such as STRING, BIGINT, DECIMAL(3,1), ARRAY<...>,
    OBJECT<...> or VOID (JSON null); NULL when the value is absent."""
    return F.schema_of_variant(value)


def _missing(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def _is_timestamp_text(value: Column, kind: Column) -> Column:
    text = F.try_variant_get(value, "$", "string")
    return (kind == "STRING") & text.rlike(ISO_DATE_TIME) & F.try_variant_get(
        value, "$", "timestamp"
    ).isNotNull()


def conforms(value: Column, dtype: T.DataType) -> Column:
    """True when a variant value may be read as ``dtype`` (NULL always may)."""
    kind = _kind(value)
    if isinstance(dtype, T.StringType):
        ok = kind == "STRING"
    elif isinstance(dtype, T.LongType):
        whole = kind.isin(*_INTEGER_KINDS) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
        ok = whole & F.try_variant_get(value, "$", "bigint").isNotNull()
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        ok = kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")
    elif isinstance(dtype, T.BooleanType):
        ok = kind == "BOOLEAN"
    elif isinstance(dtype, T.TimestampType):
        ok = _is_timestamp_text(value, kind)
    elif isinstance(dtype, T.ArrayType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        ok = elements.isNotNull() & F.forall(
            elements, lambda e: F.coalesce(conforms(e, dtype.elementType), F.lit(False))
        )
        return F.coalesce(value.isNull() | F.is_variant_null(value) | ok, F.lit(False))
    elif isinstance(dtype, T.StructType):
        ok = kind.startswith("OBJECT")
        for f in dtype.fields:
            ok = ok & conforms(field_value(value, f.name), f.dataType)
    else:
        raise TypeError(f"unsupported declared type {dtype.simpleString()}")
    return _missing(kind) | F.coalesce(ok, F.lit(False))


def typed_value(doc: Column, name: str, dtype: T.DataType) -> Column:
    return F.try_variant_get(doc, json_path(name), dtype.simpleString())


def document_problem(doc: Column, ent: Entity) -> Column:
    """Why a parsed line cannot be read as an ``ent`` record, or NULL."""
    declared = F.lit(True)
    for f in ent.source_schema().fields:
        declared = declared & conforms(field_value(doc, f.name), f.dataType)
    is_object = F.coalesce(_kind(doc).startswith("OBJECT"), F.lit(False))
    return F.when(~is_object, F.lit(MALFORMED)).when(~declared, F.lit(WRONG_TYPE))


def named_value(doc: Column, short: str, name: str, dtype: T.DataType) -> Column:
    """A field read from its short source name, or from its long ``name`` where that has a usable value."""
    value = typed_value(doc, short, dtype)
    if short == name:
        return value
    long_value = field_value(doc, name)
    usable = ~_missing(_kind(long_value)) & conforms(long_value, dtype)
    return F.when(F.coalesce(usable, F.lit(False)), typed_value(doc, name, dtype)).otherwise(value)


def document_columns(doc: Column, ent: Entity) -> list[Column]:
    """The entity's columns read from a document under their long names."""
    return [named_value(doc, ent.source_name(f.name), f.name, f.dataType).alias(f.name) for f in ent.schema.fields]


def parse_export(lines: DataFrame, line: str = "line", collection: str = "collection") -> DataFrame:
    """Parse every export line once and note why it would be rejected.

    Adds ``_doc`` (the variant) and ``_reason`` (NULL for a good line,
    ``malformed`` or ``wrong_type`` otherwise); other columns pass through.
    All collections are checked in one pass over the lines, each line by its
    own collection's fields; lines of an unknown collection are malformed.
    """
    reason = F.when(F.col(collection).isNull(), F.lit(MALFORMED))
    for ent in ENTITIES:
        reason = reason.when(F.col(collection) == ent.collection, document_problem(F.col("_doc"), ent))
    parsed = lines.withColumn("_doc", single_value(F.col(line)))
    return parsed.withColumn("_reason", reason.otherwise(F.lit(MALFORMED)))


def unquoted(value: Column, dtype: T.DataType) -> Column:
    """A variant value in which text became a number wherever ``dtype`` declares one that the text spells exactly.

    Nested lists and objects are mended likewise; everything else stays as it is.
    """
    kind = _kind(value)
    if isinstance(dtype, (T.LongType, T.DoubleType, T.FloatType)):
        text = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
        number = F.try_parse_json(text)
        return F.when(text.rlike(JSON_NUMBER) & conforms(number, dtype), number).otherwise(value)
    if isinstance(dtype, T.ArrayType):
        items = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda x: unquoted(x, dtype.elementType))
        return F.when(kind.startswith("ARRAY"), F.to_variant_object(items)).otherwise(value)
    if isinstance(dtype, T.StructType):

        def field(name: Column, inner: Column) -> Column:
            out = inner
            for f in dtype.fields:
                if not isinstance(f.dataType, (T.StringType, T.TimestampType, T.BooleanType)):
                    out = F.when(name == f.name, unquoted(inner, f.dataType)).otherwise(out)
            return out

        fields = F.transform_values(F.try_variant_get(value, "$", "map<string,variant>"), field)
        return F.when(kind.startswith("OBJECT"), F.to_variant_object(fields)).otherwise(value)
    return value


def mended_records(doc: Column, ent: Entity) -> Column:
    """The records of a parsed line that was rejected for its form only; NULL if it has another fault.

    A list of objects gives each as a record, and quoted numbers are read as numbers.
    """
    listed = F.when(_kind(doc).startswith("ARRAY"), F.try_variant_get(doc, "$", "array<variant>")).otherwise(F.array(doc))
    records = F.transform(listed, lambda x: unquoted(x, ent.source_schema()))
    good = (F.size(records) > 0) & F.forall(records, lambda x: document_problem(x, ent).isNull())
    return F.when(good, records)


def read_documents(parsed: DataFrame, ent: Entity, collection: str = "collection") -> DataFrame:
    """Good documents of one collection as entity rows (long names).

    ``extraction_date`` keeps whatever the document carried; ingest replaces
    it with the batch stamp.
    """
    good = parsed.where((F.col(collection) == ent.collection) & F.col("_reason").isNull())
    return good.select(*document_columns(F.col("_doc"), ent))


def rejected_documents(parsed: DataFrame, line: str = "line", collection: str = "collection") -> DataFrame:
    """Rejected lines with the raw text, the collection and the reason."""
    return parsed.where(F.col("_reason").isNotNull()).select(
        F.col(line).alias("record"), F.col(collection).alias("stage"), F.col("_reason").alias("reason")
    )


def read_collection_files(spark, path: str, ent: Entity) -> tuple[DataFrame, DataFrame]:
    """Read exported JSON-lines files of one collection.

    Returns the readable documents as entity rows under long names (without a
    stamp) and the rejected lines (record, stage, reason). The files are
    split across tasks like any text source.
    """
    lines = spark.read.text(path).select(F.lit(ent.collection).alias("collection"), F.col("value").alias("line"))
    parsed = parse_export(lines)
    return read_documents(parsed, ent), rejected_documents(parsed)


def read_export_sources(spark, sources: Mapping[str, str]) -> DataFrame:
    """(collection, line) of exported JSON-lines files, one path for each collection; every line is a record."""
    parts = [
        spark.read.text(path, lineSep="\n").select(F.lit(name).alias("collection"), F.col("value").alias("line"))
        for name, path in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def read_collection(lines: DataFrame, ent: Entity, collection: str = "collection") -> DataFrame:
    """One collection's readable documents with their declared fields under
    long names, ready to append (without a stamp). Fields that aren't
    declared are ignored, also one that carries a long name."""
    doc = F.col("_doc")
    declared = [(ent.source_name(f.name), f) for f in ent.schema.fields if f.name != EXTRACTION_DATE]
    readable = F.coalesce(_kind(doc).startswith("OBJECT"), F.lit(False))
    for short, f in declared:
        readable = readable & conforms(field_value(doc, short), f.dataType)
    own = lines.where(F.col(collection) == ent.collection).select(single_value(F.col("line")).alias("_doc"))
    return own.where(readable).select(*[typed_value(doc, short, f.dataType).alias(f.name) for short, f in declared])


def _kind_class(value: Column) -> Column:
    kind = _kind(value)
    return (
        F.when(kind == "VOID", F.lit(None))
        .when(kind.isin(*_INTEGER_KINDS) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$"), F.lit("int"))
        .when(kind.isin("DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), F.lit("float"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(_is_timestamp_text(value, kind), F.lit("timestamp"))
        .when(kind == "STRING", F.lit("text"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind.startswith("OBJECT"), F.lit("struct"))
        .otherwise(F.lit("text"))
    )


def infer_collection_schema(lines: DataFrame, collection: str = "collection", line: str = "line") -> DataFrame:
    """Per collection and top-level field (case-sensitive): the widened type
    of its non-null values over all valid object lines.

    bigint if all are integers; double if all are numbers and one is not an
    integer; boolean, timestamp (ISO-8601 date-time text), array or struct if
    all are of that kind; string for other text, mixed kinds or no values.
    """
    doc = single_value(F.col(line))
    objects = lines.select(collection, doc.alias("_doc")).where(F.schema_of_variant("_doc").startswith("OBJECT"))
    fields = objects.select(
        collection, F.explode(F.try_variant_get("_doc", "$", "map<string,variant>")).alias("field", "_value")
    ).select(collection, "field", _kind_class(F.col("_value")).alias("_class"))
    counts = fields.groupBy(collection, "field").agg(
        *[
            F.count(F.when(F.col("_class") == c, F.lit(1))).alias(c)
            for c in ("int", "float", "boolean", "timestamp", "text", "array", "struct")
        ],
        F.count("_class").alias("_set"),
    )
    total = F.col("_set")
    data_type = (
        F.when(total == 0, F.lit("string"))
        .when(F.col("int") == total, F.lit("bigint"))
        .when(F.col("int") + F.col("float") == total, F.lit("double"))
        .when(F.col("boolean") == total, F.lit("boolean"))
        .when(F.col("timestamp") == total, F.lit("timestamp"))
        .when(F.col("array") == total, F.lit("array"))
        .when(F.col("struct") == total, F.lit("struct"))
        .otherwise(F.lit("string"))
    )
    return counts.select(collection, "field", data_type.alias("data_type"))


def _level(values: DataFrame) -> DataFrame:
    """The parts of nested values (collection, path, value): a list's items under "[]", an object's fields under a dot and their names."""
    kind = _kind(F.col("value"))
    entries = F.map_entries(F.try_variant_get("value", "$", "map<string,variant>"))
    named = F.transform(entries, lambda x: F.struct(F.concat(F.lit("."), x["key"]).alias("key"), x["value"].alias("value")))
    fields = F.when(kind.startswith("OBJECT"), named)
    items = F.when(kind.startswith("ARRAY"), F.try_variant_get("value", "$", "array<variant>"))
    parts = F.coalesce(fields, F.transform(items, lambda x: F.struct(F.lit("[]").alias("key"), x.alias("value"))))
    return values.select("collection", "path", F.explode(parts).alias("part")).select(
        "collection", F.concat("path", F.array("part.key")).alias("path"), F.col("part.value").alias("value")
    )


def infer_nested_schema(lines: DataFrame) -> DataFrame:
    """(collection, field, data_type) of every top-level field, with the full type over all its values.

    Lines that aren't one JSON object are left out. All nested values are
    taken apart level by level, and what was found at each path is counted;
    only the paths go on from there, from the deepest up: a list's type has
    that of its items, an object's those of its fields by name. Mixed kinds
    give string where they meet, and so do paths without any value.
    """
    whole = lines.select("collection", F.array().cast("array<string>").alias("path"), single_value(F.col("line")).alias("value"))
    level = whole.where(_kind(F.col("value")).startswith("OBJECT"))
    found = []
    while True:
        level = _level(level)
        kinds = ("int", "float", "boolean", "timestamp", "text", "array", "struct")
        counts = stored(
            level.select("collection", "path", _kind_class(F.col("value")).alias("kind"))
            .groupBy("collection", "path")
            .agg(*(F.count_if(F.col("kind") == k).alias(k) for k in kinds), F.count("kind").alias("set"))
        )
        if counts.isEmpty():
            break
        found.append(counts)

    parent = F.slice("path", F.lit(1), F.size("path") - 1)
    inner = None
    for counts in reversed(found):
        total = F.col("set")
        if inner is None:
            typed = counts.withColumns({"element": F.lit(None).cast("string"), "fields": F.lit(None).cast("string")})
        else:
            typed = counts.join(inner, ["collection", "path"], "left")
        name = (
            F.when(total == 0, "string")
            .when(F.col("int") == total, "bigint")
            .when(F.col("int") + F.col("float") == total, "double")
            .when(F.col("boolean") == total, "boolean")
            .when(F.col("timestamp") == total, "timestamp")
            .when(F.col("array") == total, F.concat(F.lit("array<"), F.coalesce("element", F.lit("string")), F.lit(">")))
            .when(F.col("struct") == total, F.concat(F.lit("struct<"), F.coalesce("fields", F.lit("")), F.lit(">")))
            .otherwise("string")
        )
        types = typed.select("collection", "path", name.alias("data_type"))
        last, listed = F.element_at("path", -1), F.element_at("path", -1) == "[]"
        member = F.when(~listed, F.struct(F.substring(last, 2, 1_000_000_000).alias("name"), "data_type"))
        inner = types.groupBy("collection", parent.alias("path")).agg(
            F.max(F.when(listed, F.col("data_type"))).alias("element"),
            F.array_join(F.transform(F.array_sort(F.collect_list(member)), lambda m: F.concat(m["name"], F.lit(":"), m["data_type"])), ",").alias("fields"),
        )
    if not found:
        return lines.sparkSession.createDataFrame([], "collection string, field string, data_type string")
    return types.select("collection", F.substring(F.element_at("path", 1), 2, 1_000_000_000).alias("field"), "data_type")
