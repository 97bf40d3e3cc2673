"""JSON helpers: one checked parse per document, node kinds and shape-tolerant node reading.

Documents stay text until a job reads them. A job declares the fields it needs as paths; the
paths become one ``from_json`` schema with text leaves (objects and arrays at a text leaf come
out as JSON text, JSON null as NULL), so each document is parsed once whatever the number of
columns. Nodes whose shape varies (a list in one document, a lone value in the next) are read
either as text and parsed a second time, or as ``VARIANT`` where the kind of node matters.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_KEY = "@check"

# Strict JSON: no single quotes, no NaN/Infinity, no comments, no leading zeros, no raw
# control characters in strings. Malformed text yields NULL instead of an error.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "maxNestingDepth": str(2**31 - 1),
}

Path = Sequence[str]


def struct_from_paths(paths: Iterable[Path], leaf_types: Mapping[tuple, T.DataType] | None = None) -> T.StructType:
    """Build a nested schema from key paths; leaves are text unless ``leaf_types`` says otherwise."""
    leaf_types = dict(leaf_types or {})
    tree: dict = {}
    for path in paths:
        node = tree
        for key in path[:-1]:
            child = node.setdefault(key, {})
            if not isinstance(child, dict):
                raise ValueError(f"path {'.'.join(path)} runs through a leaf")
            node = child
        if isinstance(node.get(path[-1]), dict):
            raise ValueError(f"path {'.'.join(path)} is both a leaf and a parent")
        node[path[-1]] = leaf_types.get(tuple(path), T.StringType())

    def build(node: dict) -> T.StructType:
        return T.StructType([T.StructField(k, build(v) if isinstance(v, dict) else v) for k, v in node.items()])

    return build(tree)


def merge_structs(*schemas: T.StructType) -> T.StructType:
    """Union of struct schemas; shared nested structs are merged field by field."""
    fields: dict[str, T.DataType] = {}
    for schema in schemas:
        for f in schema.fields:
            prev = fields.get(f.name)
            if prev is None:
                fields[f.name] = f.dataType
            elif isinstance(prev, T.StructType) and isinstance(f.dataType, T.StructType):
                fields[f.name] = merge_structs(prev, f.dataType)
            elif prev != f.dataType:
                raise ValueError(f"field {f.name} declared as {prev} and {f.dataType}")
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


def at_path(col: Column, path: Path) -> Column:
    """Field access along a key path; keys may hold '#', '@' or ':'."""
    for key in path:
        col = col.getField(key)
    return col


def project(doc: Column, mapping: Sequence[tuple[str, Path]]) -> list[Column]:
    """Columns named as in ``mapping`` read from the parsed document ``doc``."""
    return [at_path(doc, path).alias(name) for name, path in mapping]


def checked_parse(content: Column, schema: T.StructType) -> tuple[Column, Column]:
    """Parse a document and tell whether it is exactly one valid JSON object, in one pass.

    The text is parsed as the array ``[<text>, {"@check": "<md5 of text>"}]``. A truncated
    document, trailing text after the object, or any syntax error makes the array fail or end
    early, so the check element only survives when the text is one complete JSON value. A leading
    '{' makes that value an object. Returns ``(doc, valid)``; ``doc`` is NULL when not valid.
    """
    parsed, digest = parse_with_check(content, schema)
    valid = holds_one_object(content, parsed, digest)
    return F.when(valid, F.get(parsed, 0)), valid


def parse_with_check(content: Column, schema: T.StructType) -> tuple[Column, Column]:
    """The array that ``checked_parse`` describes, and the digest its check element must hold."""
    digest = F.md5(content)
    wrapped = F.concat(F.lit("["), content, F.lit(',{"' + CHECK_KEY + '":"'), digest, F.lit('"}]'))
    element = merge_structs(schema, T.StructType([T.StructField(CHECK_KEY, T.StringType())]))
    return F.from_json(wrapped, T.ArrayType(element), STRICT_JSON), digest


def holds_one_object(content: Column, parsed: Column, digest: Column) -> Column:
    valid = (content.rlike(r"^[ \t\r\n]*\{")
             & (F.size(parsed) == 2)
             & (F.get(parsed, 1).getField(CHECK_KEY) == digest))
    return F.coalesce(valid, F.lit(False))


def parsed_once(docs: DataFrame, schema: T.StructType) -> DataFrame:
    """``docs`` with ``doc`` (NULL when not valid) and ``valid``, each text parsed a single time.

    The parse leaves a Generate step, which keeps the optimizer from copying it into every place
    that reads a field.
    """
    parsed, digest = parse_with_check(F.col("content"), schema)
    staged = docs.select("*", F.explode(F.array(F.struct(parsed.alias("parsed"), digest.alias("digest")))).alias("_once"))
    valid = holds_one_object(F.col("content"), F.col("_once.parsed"), F.col("_once.digest"))
    return (staged.withColumn("valid", valid)
            .withColumn("doc", F.when(F.col("valid"), F.get("_once.parsed", F.lit(0)))).drop("_once"))


def parse_valid(docs: DataFrame, schema: T.StructType, keep: Sequence[str] = ("member", "landed_at")) -> DataFrame:
    """Keep the valid documents of ``docs`` (column ``content``) with their parse in ``doc``."""
    return parsed_once(docs, schema).where(F.col("valid")).select(*keep, "doc")


def with_validity(docs: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """All documents with ``valid`` and a short ``reason`` for invalid ones (``doc`` when a schema is given)."""
    checked, valid = parsed_once(docs, schema or T.StructType([])), F.col("valid")
    trimmed = F.regexp_replace(F.col("content"), r"^[ \t\r\n]+", "")
    reason = (F.when(valid, F.lit(None).cast("string"))
               .when(F.col("content").isNull(), F.lit("not UTF-8 text"))
               .when(F.col("content") == "", F.lit("empty content"))
               .when(trimmed == "", F.lit("only white space"))
               .when(~trimmed.startswith("{"), F.lit("top-level value is not a JSON object"))
               .otherwise(F.lit("malformed JSON: truncated, trailing text or a syntax error")))
    out = checked.withColumn("reason", reason)
    return out.drop("doc") if schema is None else out


def variant_kind(node: Column) -> Column:
    """Kind of a VARIANT node: array, object, string, number, boolean, null, or missing (SQL NULL)."""
    shape = F.call_function("schema_of_variant", node)
    return (F.when(node.isNull(), F.lit("missing"))
             .when(shape == "VOID", F.lit("null"))
             .when(shape.startswith("ARRAY"), F.lit("array"))
             .when(shape.startswith("OBJECT"), F.lit("object"))
             .when(shape == "STRING", F.lit("string"))
             .when(shape == "BOOLEAN", F.lit("boolean"))
             .otherwise(F.lit("number")))


def variant_text(node: Column) -> Column:
    """Text of a VARIANT node: a string unquoted, JSON null as NULL, anything else as JSON text."""
    shape = F.call_function("schema_of_variant", node)
    return (F.when(node.isNull() | F.is_variant_null(node), F.lit(None).cast("string"))
             .when(shape == "STRING", F.variant_get(node, "$", "string"))
             .otherwise(F.to_json(node)))


def variant_values(node: Column) -> Column:
    """The values of a node that is a list or a lone value, as an array of text.

    A list gives its elements in order (a JSON null element gives NULL); a lone value gives one
    element; JSON null or a missing node gives an empty array.
    """
    elements = F.try_variant_get(node, "$", "array<variant>")
    return (F.when(node.isNull() | F.is_variant_null(node), F.array().cast("array<string>"))
             .when(elements.isNotNull(), F.transform(elements, variant_text))
             .otherwise(F.array(variant_text(node))))


def is_nil_marker(text: Column) -> Column:
    """Whether a text leaf holds an XML nil marker: an object with the key '@xmlns:xsi'."""
    return text.startswith("{") & F.coalesce(
        F.array_contains(F.json_object_keys(text), "@xmlns:xsi"), F.lit(False))


def unless_nil(text: Column, node: Column) -> Column:
    """NULL for a nil-marker object, the text otherwise; ``node`` is the same leaf as a VARIANT."""
    return F.when(is_nil_marker(text) & (variant_kind(node) == "object"), F.lit(None).cast("string")).otherwise(text)
