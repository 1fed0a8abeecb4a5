"""DataFrame size tracking, used to decide when to use a broadcast join."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from kerbside.functions.sql_text import identifier
from kerbside.limits import BROADCAST_BYTES

WORD_BYTES = 8


@dataclass(frozen=True)
class Measured:
    """A DataFrame with upper bounds on its row count and uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    size: int

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= BROADCAST_BYTES.get(self.frame.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the broadcast threshold."""
        return broadcast(self.frame) if self.fits_broadcast else self.frame

    def bounding(self, subset_df: DataFrame) -> "Measured":
        """Wrap a subset of this DataFrame's rows or columns, reusing the same upper bounds."""
        return replace(self, frame=subset_df)

    def where(self, condition: Column) -> "Measured":
        return self.bounding(self.frame.where(condition))

    def union(self, other: "Measured") -> "Measured":
        union_df = self.frame.unionByName(other.frame)
        return Measured(union_df, self.rows + other.rows, self.size + other.size)


def row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes.

    Supports scalars, strings, numeric arrays and structs of these types.
    """
    terms = [f"{WORD_BYTES * (len(schema) + 1)}L"]
    for field in schema:
        col_name = prefix + identifier(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length({col_name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            terms.append(f"{WORD_BYTES}L * coalesce(array_size({col_name}), 0)")
        elif isinstance(field.dataType, StructType):
            terms.append(row_bytes_sql(field.dataType, f"{col_name}."))
    return " + ".join(terms)


def size_metrics(alias: str, schema: StructType, predicate: str = "true") -> Column:
    """Return an aggregate struct of the count and bytes of rows matching the SQL ``predicate``."""
    size_sql = f"coalesce(sum(if({predicate}, {row_bytes_sql(schema)}, 0)), 0)"
    return expr(f"struct(count_if({predicate}), {size_sql}) AS {identifier(alias)}")
