"""Typed JSON decoding and schema validation, implemented as Spark SQL expressions.

Unknown keys are ignored, duplicate keys take the last value, any field may be missing or null, and
content after the first complete value is ignored. Each type below documents the coercions it
allows. Any other mismatch makes the whole document invalid.

``from_json`` is fast but does not follow these rules: it rejects quoted numbers and stringifies
objects in string fields. It serves as a fast path when its result is unambiguous, which is nearly
always. The remaining documents are parsed as a VARIANT, which preserves the original JSON types,
and are then validated and converted field by field.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '_unread')"""
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'
_LOSSY_NUMBER = r'(?:"\s*+:|[,\[])\s*+(?:-0|-?\d++[.eE]|-?\d{19})'
_MARKED_TOKEN = r'"([^|"]++)\|"|(")\|((?:[^"\\]++|\\.)*+")'
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"
# An unquoted number or keyword counts as complete regardless of trailing content, even though the
# parser requires a separator.
_UNQUOTED_SCALAR = r"\A[ \t\r\n]*+(true|false|null|-?\d)"
# Matches an object, array or float that from_json has stringified in a string field.
_RENDERED_VALUE = r'\A(\{.*\}\z|\[.*\]\z|"-?Infinity|-?\d+\.\d+(E|\z))'


@dataclass(frozen=True)
class Node:
    """A reference to the value at a JSON path in a parsed document.

    ``document`` is SQL for the VARIANT. ``spelled`` is SQL for the same document with its numbers
    quoted; it is only evaluated when a number's original text is needed.
    """

    document: str
    spelled: str
    path: str = "$"

    def field(self, name: str) -> "Node":
        return replace(self, path=f"{self.path}.{name}")

    def cast(self, sql_type: str) -> str:
        return f"try_variant_get({self.document}, '{self.path}', '{sql_type}')"

    def is_a(self, *type_names: str) -> str:
        """Return SQL that tests for any of the given VARIANT types. A missing value is VOID."""
        actual_type = f"coalesce(schema_of_variant({self.cast('variant')}), 'VOID')"
        return f"{actual_type} RLIKE '^({'|'.join(type_names)})'"

    @property
    def spelling(self) -> str:
        return f"try_variant_get({self.spelled}, '{self.path}', 'string')"


class JsonType(ABC):
    """Base class for JSON schema types. Methods return SQL expressions."""

    sql_type: str

    @abstractmethod
    def value(self, node: Node) -> str:
        """Return SQL for the typed value, which is null if missing or of an incompatible type."""

    def fits(self, node: Node, value: str) -> str:
        """Return SQL that checks whether ``node``, decoded as ``value``, is present and valid."""
        return f"{value} IS NOT NULL"

    def doubts(self, value: str) -> list[str]:
        """Return predicates on the ``from_json`` result that trigger the VARIANT fallback."""
        return []


class Text(JsonType):
    """A string. Numbers and booleans are coerced to their literal text."""

    sql_type = "string"

    def value(self, node: Node) -> str:
        return f"""CASE
            WHEN {node.is_a("STRING", "BIGINT", "BOOLEAN")} THEN {node.cast("string")}
            WHEN {node.is_a("DECIMAL", "DOUBLE")} THEN {node.spelling} END"""

    def doubts(self, value: str) -> list[str]:
        return [f"{value} RLIKE r'(?s){_RENDERED_VALUE}'"]


class Boolean(JsonType):
    """A quoted or unquoted boolean, or an integer (0 is false, any other value is true)."""

    sql_type = "boolean"

    def value(self, node: Node) -> str:
        return f"""CASE
            WHEN {node.is_a("BIGINT")} OR {node.cast("string")} IN ('true', 'false')
                THEN {node.cast("boolean")}
            WHEN {node.is_a("DECIMAL", "DOUBLE")} AND {node.spelling} RLIKE r'{_INTEGER_PATTERN}'
                THEN true END"""


@dataclass(frozen=True)
class Integer(JsonType):
    """A number that fits ``sql_type`` when truncated toward zero. If quoted, it must be an integer."""

    sql_type: str = "bigint"

    def value(self, node: Node) -> str:
        return f"""CASE
            WHEN {node.is_a("DECIMAL", "DOUBLE")} OR {node.cast("string")} RLIKE r'{_INTEGER_PATTERN}'
            THEN {node.cast(self.sql_type)} END"""


class EpochMillis(Integer):
    """An integer timestamp in epoch milliseconds, within the years 1 to 9999."""

    _IN_RANGE = "BETWEEN -62135596800000 AND 253402300799999"

    def fits(self, node: Node, value: str) -> str:
        return f"({value} {self._IN_RANGE}) IS TRUE"

    def doubts(self, value: str) -> list[str]:
        return [f"{value} NOT {self._IN_RANGE}"]


class Double(JsonType):
    """A finite number, with or without quotes."""

    sql_type = "double"

    def value(self, node: Node) -> str:
        return f"if({node.cast('string')} RLIKE r'{_NUMBER_PATTERN}', {node.cast('double')}, NULL)"

    def fits(self, node: Node, value: str) -> str:
        return f"(abs({value}) < double('Infinity')) IS TRUE"

    def doubts(self, value: str) -> list[str]:
        return [f"abs({value}) >= double('Infinity')"]


class AnyObject(JsonType):
    """An object with any content."""

    sql_type = "variant"

    def value(self, node: Node) -> str:
        return f"if({node.is_a('OBJECT')}, {node.cast('variant')}, NULL)"

    def doubts(self, value: str) -> list[str]:
        is_object = f"try_cast({value} AS struct<>) IS NOT NULL"
        return [f"NOT ({value} IS NULL OR {is_object})"]


class SkippedObject(JsonType):
    """An object whose content must be well-formed but is discarded."""

    sql_type = "struct<>"

    def value(self, node: Node) -> str:
        return node.cast(self.sql_type)


@dataclass(frozen=True)
class Object(JsonType):
    """An object with known fields, decoded to a struct."""

    fields: Mapping[str, JsonType]

    @property
    def members(self) -> str:
        return ", ".join(
            f"`{name}`: {schema.sql_type}" for name, schema in self.fields.items()
        )

    @property
    def sql_type(self) -> str:
        return f"struct<{self.members}>"

    def value(self, node: Node) -> str:
        values = {
            name: schema.value(node.field(name)) for name, schema in self.fields.items()
        }
        return f"if({node.cast('struct<>')} IS NULL, NULL, {named_struct_sql(values)})"

    def fits(self, node: Node, value: str) -> str:
        checks = [f"{value} IS NOT NULL"]
        for name, schema in self.fields.items():
            field = node.field(name)
            checks.append(
                f"({schema.fits(field, f'{value}.{name}')} OR {field.is_a('VOID')})"
            )
        return f"({' AND '.join(checks)})"

    def doubts(self, value: str) -> list[str]:
        return [
            condition
            for name, schema in self.fields.items()
            for condition in schema.doubts(f"{value}.{name}")
        ]


@dataclass(frozen=True)
class Array(JsonType):
    """An array of objects that share one schema."""

    entry: Object

    @property
    def sql_type(self) -> str:
        return f"array<{self.entry.sql_type}>"

    def value(self, node: Node) -> str:
        return self._each(node, self.entry.value(self._entry(node)))

    def fits(self, node: Node, value: str) -> str:
        checks = self._each(
            node, self.entry.fits(self._entry(node), f"{value}[_place]")
        )
        return f"array_contains({checks}, false) IS FALSE"

    def doubts(self, value: str) -> list[str]:
        needs_fallback = " OR ".join(["_entry IS NULL", *self.entry.doubts("_entry")])
        return [f"{value} IS NULL", f"exists({value}, _entry -> {needs_fallback})"]

    @staticmethod
    def _entry(node: Node) -> Node:
        quoted_entry = (
            f"variant_get({node.spelled}, '{node.path}', 'array<variant>')[_place]"
        )
        return Node("_entry", quoted_entry)

    @staticmethod
    def _each(node: Node, body: str) -> str:
        return f"transform({node.cast('array<variant>')}, (_entry, _place) -> {body})"


def named_struct_sql(fields: Mapping[str, str]) -> str:
    """Build a ``named_struct`` call from a mapping of field names to SQL expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def lossless_json_sql(variant_sql: str, json_sql: str, field: str | None = None) -> str:
    """Return SQL that serializes a VARIANT as JSON, preserving its numeric literals.

    ``variant_sql`` is the parsed form of ``json_sql``, or of its ``field`` if given.

    A VARIANT rounds long numbers and turns 1.0 into 1. If the source may contain such a number, it
    is reparsed with every number encoded as a marked string, which is undone after serialization.
    """
    marked = f"regexp_replace({json_sql}, r'{_STRING_OR_NUMBER}', '\"$2|$1\"')"
    path = f'$["|{field}"]' if field else "$"
    serialized = f"to_json(try_variant_get(try_parse_json({marked}), '{path}'))"
    return f"""if(
        {variant_sql} IS NOT NULL AND {json_sql} RLIKE r'{_LOSSY_NUMBER}',
        regexp_replace({serialized}, r'{_MARKED_TOKEN}', '$1$2$3'),
        to_json({variant_sql}))"""


def parse_variant(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into the VARIANT column ``output_col``, which is null if parsing fails."""
    return _expand_struct(
        df, named_struct_sql({output_col: f"try_parse_json(`{json_col}`)"})
    )


def with_well_formed(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``well_formed``: whether ``json_col`` starts with a complete JSON value of any type."""
    well_formed = f"{_is_well_formed_sql(f'`{json_col}`')} AS well_formed"
    return (
        parse_variant(df, json_col, "_document")
        .selectExpr("*", well_formed)
        .drop("_document")
    )


def decode(df: DataFrame, json_col: str, schema: Object | Array) -> DataFrame:
    """Decode ``json_col``, adding ``well_formed``, ``valid`` and ``decoded`` (null if invalid)."""
    decoded = _expand_struct(df, _decode_sql(f"`{json_col}`", schema))
    return decoded.selectExpr("*", "decoded IS NOT NULL AS valid")


def decode_by_selector(
    df: DataFrame,
    json_col: str,
    selector_col: str,
    schemas: Mapping[str, Object | Array],
) -> DataFrame:
    """Decode each row using only the schema named in ``selector_col``.

    Adds ``valid`` and one column per schema. Rows that name an unknown schema are invalid.
    """
    columns = {
        name: f"if(`{selector_col}` = '{name}', {_decode_sql(f'`{json_col}`', schema)}.decoded, NULL)"
        for name, schema in schemas.items()
    }
    is_valid = " OR ".join(f"`{name}` IS NOT NULL" for name in schemas)
    return _expand_struct(df, named_struct_sql(columns)).selectExpr(
        "*", f"{is_valid} AS valid"
    )


def _decode_sql(json_sql: str, schema: Object | Array) -> str:
    """Return SQL for a struct of ``well_formed`` and ``decoded``."""
    if isinstance(schema, Object):
        source = json_sql
        fields_ddl = schema.members
        fallback_conditions = schema.doubts("_read")
        fast_path_value = named_struct_sql(
            {name: f"_read.{name}" for name in schema.fields}
        )
    else:
        # from_json only reports errors for objects, so wrap the array in one. A comma after the
        # array could inject extra fields into the wrapper.
        source = f"""concat('{{"list":', {json_sql}, '}}')"""
        fields_ddl = f"list: {schema.sql_type}"
        fast_path_value = "_read.list"
        fallback_conditions = [
            rf"{json_sql} RLIKE r'\]\s*,'",
            *schema.doubts(fast_path_value),
        ]
    quoted = f"regexp_replace({json_sql}, r'{_STRING_OR_NUMBER}', '\"$1$2\"')"
    root = Node("_document", f"try_parse_json({quoted})")
    is_valid = schema.fits(root, "_value")
    fallback_fields = {
        "well_formed": _is_well_formed_sql(json_sql),
        "decoded": _let("_value", schema.value(root), f"if({is_valid}, _value, NULL)"),
    }
    result_sql = f"""if(
        {" OR ".join(["_read IS NULL", "_read._unread IS NOT NULL", *fallback_conditions])},
        {_let("_document", f"try_parse_json({json_sql})", named_struct_sql(fallback_fields))},
        {named_struct_sql({"well_formed": "true", "decoded": fast_path_value})})"""
    schema_ddl = f"struct<{fields_ddl}, _unread: string>"
    return _let(
        "_read",
        f"from_json({source}, '{schema_ddl}', {_STRICT_JSON_OPTIONS})",
        result_sql,
    )


def _is_well_formed_sql(json_sql: str) -> str:
    return f"_document IS NOT NULL OR ({json_sql} RLIKE r'{_UNQUOTED_SCALAR}') IS TRUE"


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _expand_struct(df: DataFrame, struct_sql: str) -> DataFrame:
    """Expand a struct into columns using a generator, so downstream filters do not re-evaluate it.

    Also enables ``spark.sql.variant.allowDuplicateKeys`` for the session, since it cannot be set
    per expression.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.selectExpr("*", f"inline(array({struct_sql}))")
