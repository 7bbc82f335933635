"""Projections shared by the page and CSV readers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.typed_text import TYPE_PARSERS
from doorstep.schema import FIELDS


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown through it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    re-parse a page for every reference. It does not inline the output of a generator.
    """
    return df.withColumn(name, expr).withColumn(name, F.expr(f"explode(array({name}))"))


def cast_fields(df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the numeric and boolean fields from strings.

    Unparseable values become null or, if ``strict``, fail the job.

    Each parser is applied to an array of all fields of its type. Applying them per field generates
    a method too large for the JVM to compile.
    """
    columns = set(df.columns)
    arrays, typed_columns = [], {}
    for dtype, parse in TYPE_PARSERS.items():
        names = [
            field.name
            for field in FIELDS
            if field.dtype == dtype and field.name in columns
        ]
        parser = _make_strict_parser(parse, names) if strict else parse
        arrays.append(
            F.transform(F.array(names).cast("array<string>"), parser).alias(dtype)
        )
        typed_columns |= {
            name: F.expr(f"typed.`{dtype}`[{i}]") for i, name in enumerate(names)
        }
    return (
        compute_once(df, "typed", F.struct(arrays))
        .withColumns(typed_columns)
        .drop("typed")
    )


def _make_strict_parser(
    parse: Callable[[Column], Column], names: list[str]
) -> Callable[..., Column]:
    def parse_or_raise(text: Column, index: Column) -> Column:
        error_message = F.format_string("Unreadable %s: %s", F.lit(names)[index], text)
        return F.when(
            text.isNotNull(), F.coalesce(parse(text), F.raise_error(error_message))
        )

    return parse_or_raise
