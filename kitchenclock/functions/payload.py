"""Parsing of loosely typed JSON.

Responses are parsed into variants, which preserve each node's type. A node of the wrong type is read as null without
affecting its siblings, whereas ``from_json`` with a fixed schema would lose the entire enclosing array.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from kitchenclock.functions.evaluation import takes_names, with_column_evaluated_once
from kitchenclock.functions.spelling import quote_numeric_hours_sql

# Falsy JSON values, as serialized by Spark. Everything else is truthy, including "0" and [].
FALSY_JSON = ("false", "null", "0", "0.0", "-0.0", '""')

# Spark's parser stops after the first value and ignores trailing content. To detect this, the input is parsed as the
# array [text, {END_SENTINEL: {}}]: the sentinel is the second element only if the text is exactly one complete value.
END_SENTINEL = "end_5f0c9e27"

# Spark's parser allows at most 1000 levels of nesting, and the wrapper array uses one of them.
MAX_DEPTH = 999

# Casting to these types checks a node's JSON type without reading its content.
ANY_OBJECT = "struct<>"
ANY_ARRAY = "array<struct<>>"


@dataclass(frozen=True)
class Document:
    """A JSON path into a variant column. Navigation is lazy: no data is copied until ``get`` is called."""

    column: str
    path: str = "$"

    def at(self, *fields: str) -> "Document":
        """Return a Document with the given field names appended to the path. Names are not escaped."""
        return Document(self.column, ".".join((self.path, *fields)))

    def get(self, as_type: str = "variant") -> Column:
        """Extract the value as the given Spark type. Parts that are missing or cannot be cast are null."""
        return F.try_variant_get(self.column, self.path, as_type)

    def values(self, as_type: str = "variant") -> Column:
        """Return an object's values or an array's elements, or null for any other type."""
        return F.coalesce(
            F.map_values(self.get(f"map<string,{as_type}>")),
            self.get(f"array<{as_type}>"),
        )

    def is_object(self) -> Column:
        return self.get(ANY_OBJECT).isNotNull()

    def is_array(self) -> Column:
        return self.get(ANY_ARRAY).isNotNull()

    def is_parsed(self) -> Column:
        """Check whether the row contained valid JSON."""
        return F.col(self.column).isNotNull()


def json_text_sql(df: DataFrame, col_name: str) -> str:
    """Return a SQL expression that converts a string, variant or nested column to a JSON string."""
    is_parsed = isinstance(
        df.schema[col_name].dataType, VariantType | StructType | MapType | ArrayType
    )
    return (
        f"to_json({col_name}, map('ignoreNullFields', 'false'))"
        if is_parsed
        else f"string({col_name})"
    )


def parse_json_column(
    df: DataFrame, col_name: str, quote_hours: bool = True
) -> tuple[DataFrame, Document]:
    """Parse a JSON column once per row, unless it is already a variant, and return the DataFrame and root Document.

    This is the single definition of valid JSON: the document is null unless the text is exactly one complete JSON
    value, nested at most MAX_DEPTH levels deep, with no duplicate keys in any object. With ``quote_hours``, numeric
    times and weekdays are converted to strings that preserve the original literal.
    """
    if isinstance(df.schema[col_name].dataType, VariantType):
        return df, Document(col_name)
    parsed_col = f"parsed_{col_name}"
    json_text = json_text_sql(df, col_name)
    json_text = F.expr(quote_numeric_hours_sql(json_text) if quote_hours else json_text)
    wrapped_json = F.concat(
        F.lit("["), json_text, F.lit(f',{{"{END_SENTINEL}":{{}}}}]')
    )
    is_complete = Document(parsed_col, "$[1]").at(END_SENTINEL).is_object()
    df = with_column_evaluated_once(df, parsed_col, F.try_parse_json(wrapped_json))
    return df.withColumn(parsed_col, F.when(is_complete, F.col(parsed_col))), Document(
        parsed_col, "$[0]"
    )


@takes_names
def is_truthy(node: Column) -> Column:
    """Check whether a variant is present and not false, null, zero or the empty string."""
    return ~F.coalesce(F.to_json(node), F.lit("null")).isin(*FALSY_JSON)


def is_array(node: Column) -> Column:
    return node.try_cast(ANY_ARRAY).isNotNull()


def scalar_text(node: Column) -> Column:
    """Return a JSON string's value or the JSON text of a number or boolean, or null for any other type."""
    return F.when(
        node.try_cast(ANY_OBJECT).isNull() & ~is_array(node), node.try_cast("string")
    )


def string_or_null(node: Column) -> Column:
    """Return a JSON string's value, or null for any other type. Only JSON strings can be cast to binary."""
    return node.try_cast("binary").cast("string")


def flatten_non_null(arrays: Column) -> Column:
    """Flatten an array of arrays, skipping null inner arrays, which would make plain ``flatten`` return null."""
    return F.flatten(F.array_compact(arrays))
