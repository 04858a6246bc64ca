"""Definitions of the eight feeds: file names, delimiters, keys and columns.

The RAW and CORE schemas, landing file validation and RAW row cleaning are all derived from these
definitions. New columns and feeds only need to be declared here.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


class FieldKind(Enum):
    """The format of a field in a landing file."""

    INTEGER = "digits, typed as soon as they are loaded"
    NUMBER = "a number with a decimal comma"
    DATE = "a day as DD.MM.YY"
    QUOTED = "text in double quotes"
    PADDED = "text in double quotes, padded with spaces"
    COMMENT = "text in double quotes, with stray spaces and full stops at its ends"


# Characters trimmed from both ends of each kind of string field during cleaning.
TRIM_CHARACTERS = {
    FieldKind.QUOTED: '"',
    FieldKind.PADDED: '" ',
    FieldKind.COMMENT: '" .',
}

_CORE_TYPES = {
    FieldKind.INTEGER: LongType(),
    FieldKind.NUMBER: DoubleType(),
    FieldKind.DATE: DateType(),
}
_LOAD_DATE = StructField("load_date", DateType())


@dataclass(frozen=True)
class Field:
    """A feed column. Widths are in code points, measured before trimming for RAW and after for CORE."""

    name: str
    kind: FieldKind
    raw_width: int | None = None
    core_width: int | None = None
    required: bool = False

    @property
    def raw_type(self) -> DataType:
        return LongType() if self.kind is FieldKind.INTEGER else StringType()

    @property
    def core_type(self) -> DataType:
        return _CORE_TYPES.get(self.kind, StringType())


@dataclass(frozen=True)
class Feed:
    """A nightly source feed. ``key`` is its business key; no layer enforces uniqueness on it."""

    name: str
    file_name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    delimiter: str = "|"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def raw_schema(self) -> StructType:
        return StructType(
            [*(StructField(f.name, f.raw_type) for f in self.fields), _LOAD_DATE]
        )

    @property
    def core_schema(self) -> StructType:
        return StructType(
            [*(StructField(f.name, f.core_type) for f in self.fields), _LOAD_DATE]
        )


# File layouts agreed with the source system: fields in file order, with their RAW and CORE widths.
REGION = Feed(
    name="region",
    file_name="h_region.csv",
    delimiter=",",
    key=("r_regionkey",),
    fields=(
        Field("r_regionkey", FieldKind.INTEGER),
        Field("r_name", FieldKind.PADDED, 50, 25),
        Field("r_comment", FieldKind.COMMENT, 152, 152),
    ),
)

NATION = Feed(
    name="nation",
    file_name="h_nation.dsv",
    key=("n_nationkey",),
    fields=(
        Field("n_nationkey", FieldKind.INTEGER, required=True),
        Field("n_name", FieldKind.PADDED, 27, 27),
        Field("n_regionkey", FieldKind.INTEGER),
        Field("n_comment", FieldKind.COMMENT, 155, 155),
    ),
)

CUSTOMER = Feed(
    name="customer",
    file_name="h_customer.dsv",
    key=("c_custkey",),
    fields=(
        Field("c_custkey", FieldKind.INTEGER, required=True),
        Field("c_name", FieldKind.QUOTED, 27, 25),
        Field("c_address", FieldKind.QUOTED, 42, 40),
        Field("c_nationkey", FieldKind.INTEGER),
        Field("c_phone", FieldKind.PADDED, 17, 15),
        Field("c_acctbal", FieldKind.NUMBER, 20),
        Field("c_mktsegment", FieldKind.PADDED, 12, 10),
        Field("c_comment", FieldKind.COMMENT, 119, 117),
    ),
)

SUPPLIER = Feed(
    name="supplier",
    file_name="h_supplier.dsv",
    key=("s_suppkey",),
    fields=(
        Field("s_suppkey", FieldKind.INTEGER, required=True),
        Field("s_name", FieldKind.PADDED, 50, 25),
        Field("s_address", FieldKind.PADDED, 100, 40),
        Field("s_nationkey", FieldKind.INTEGER),
        Field("s_phone", FieldKind.PADDED, 50, 15),
        Field("s_acctbal", FieldKind.NUMBER, 50),
        Field("s_comment", FieldKind.COMMENT, 200, 101),
    ),
)

PART = Feed(
    name="part",
    file_name="h_part.dsv",
    key=("p_partkey",),
    fields=(
        Field("p_partkey", FieldKind.INTEGER, required=True),
        Field("p_name", FieldKind.QUOTED, 57, 55),
        Field("p_mfgr", FieldKind.PADDED, 27, 25),
        Field("p_brand", FieldKind.PADDED, 12, 10),
        Field("p_type", FieldKind.QUOTED, 27, 25),
        Field("p_size", FieldKind.INTEGER),
        Field("p_container", FieldKind.PADDED, 12, 10),
        Field("p_retailprice", FieldKind.INTEGER),
        Field("p_comment", FieldKind.COMMENT, 25, 23),
    ),
)

PARTSUPP = Feed(
    name="partsupp",
    file_name="h_partsupp.dsv",
    key=("ps_partkey", "ps_suppkey"),
    fields=(
        Field("ps_partkey", FieldKind.INTEGER, required=True),
        Field("ps_suppkey", FieldKind.INTEGER, required=True),
        Field("ps_availqty", FieldKind.INTEGER),
        Field("ps_supplycost", FieldKind.NUMBER, 10, required=True),
        Field("ps_comment", FieldKind.COMMENT, 201, 199),
    ),
)

ORDERS = Feed(
    name="orders",
    file_name="h_order.dsv",
    key=("o_orderkey",),
    fields=(
        Field("o_orderkey", FieldKind.INTEGER, required=True),
        Field("o_custkey", FieldKind.INTEGER, required=True),
        Field("o_orderstatus", FieldKind.QUOTED, 3, 1),
        Field("o_totalprice", FieldKind.NUMBER, 20),
        Field("o_orderdate", FieldKind.DATE, 20),
        Field("o_orderpriority", FieldKind.PADDED, 17, 15),
        Field("o_clerk", FieldKind.PADDED, 17, 15),
        Field("o_shippriority", FieldKind.INTEGER),
        Field("o_comment", FieldKind.COMMENT, 81, 79),
    ),
)

LINEITEM = Feed(
    name="lineitem",
    file_name="h_lineitem.dsv",
    key=("l_orderkey", "l_linenumber"),
    fields=(
        Field("l_orderkey", FieldKind.INTEGER, required=True),
        Field("l_partkey", FieldKind.INTEGER, required=True),
        Field("l_suppkey", FieldKind.INTEGER, required=True),
        Field("l_linenumber", FieldKind.INTEGER, required=True),
        Field("l_quantity", FieldKind.INTEGER, required=True),
        Field("l_extendedprice", FieldKind.NUMBER, 50, required=True),
        Field("l_discount", FieldKind.NUMBER, 50, required=True),
        Field("l_tax", FieldKind.NUMBER, 50, required=True),
        Field("l_returnflag", FieldKind.QUOTED, 3, 1),
        Field("l_linestatus", FieldKind.QUOTED, 3, 1),
        Field("l_shipdate", FieldKind.DATE, 10),
        Field("l_commitdate", FieldKind.DATE, 10),
        Field("l_receiptdate", FieldKind.DATE, 10),
        Field("l_shipinstruct", FieldKind.PADDED, 27, 25),
        Field("l_shipmode", FieldKind.PADDED, 12, 10),
        Field("l_comment", FieldKind.COMMENT, 46, 44),
    ),
)

FEEDS = (REGION, NATION, CUSTOMER, SUPPLIER, PART, PARTSUPP, ORDERS, LINEITEM)


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` that references the key of ``parent``."""

    child: Feed
    column: str
    parent: Feed


FOREIGN_KEYS = (
    ForeignKey(NATION, "n_regionkey", REGION),
    ForeignKey(CUSTOMER, "c_nationkey", NATION),
    ForeignKey(SUPPLIER, "s_nationkey", NATION),
    ForeignKey(PARTSUPP, "ps_partkey", PART),
    ForeignKey(PARTSUPP, "ps_suppkey", SUPPLIER),
    ForeignKey(ORDERS, "o_custkey", CUSTOMER),
    ForeignKey(LINEITEM, "l_orderkey", ORDERS),
    ForeignKey(LINEITEM, "l_partkey", PART),
    ForeignKey(LINEITEM, "l_suppkey", SUPPLIER),
)


def build_core_schema(columns: list[str] | tuple[str, ...]) -> StructType:
    """Build a schema from the given CORE columns, which may belong to any feed."""
    column_types = {
        field.name: field.core_type for feed in FEEDS for field in feed.fields
    }
    return StructType([StructField(name, column_types[name]) for name in columns])
