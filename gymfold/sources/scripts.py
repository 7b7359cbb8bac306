"""Source and sink for SQL scripts of multi-row ``INSERT`` statements.

Scripts are read and written row by row, so a single statement can span many tasks and files.
``script_units`` splits the text into rows. This module validates each statement with an
aggregation, then joins its table name and column list onto its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    format_string,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    to_date,
    upper,
    when,
)
from pyspark.sql.types import NumericType

from gymfold.functions.clock import format_time_of_day
from gymfold.functions.parsing import parse_value
from gymfold.operators.joins import salted_lookup, union_all, build_range_filters
from gymfold.operators.packing import pack_texts
from gymfold.operators.running import sum_of, with_running_totals
from gymfold.schema import DATE, TIMESTAMP, Field, Table
from gymfold.sources.scratch import sized
from gymfold.sources.script_units import (
    CHUNK_KEY,
    MAX_UNIT_BYTES,
    line_breaks,
    read_units,
)

SCRIPT_ORDER = (*CHUNK_KEY, "at")

_ROWS_PER_STATEMENT = 500

# Possessive quantifiers keep matching linear and avoid stack overflows.
_QUOTED = r"'[^']*+'"
_INSERT = r"""(?i)\A\s*+insert\s++into\s++(?:\w+\.)?"?(\w++)"?\s*+"""
_COLUMN_LIST = r"(?i)\A\(([^()']++)\)\s*+values\s*+\z"
_ROW = rf"\A\(((?:[^'()]++|{_QUOTED}|\([^'()]*+\))*+)\)\s*+"
_ROW_OF_RUN = rf"\(((?:[^')]++|{_QUOTED})*+)\)"
_WHITESPACE = r" \t\r\n"
_VALUE = rf"[{_WHITESPACE}]*+((?:[{_WHITESPACE}]*+(?:[^',{_WHITESPACE}]++|{_QUOTED}))*+)[{_WHITESPACE}]*+,"
_CURRENT_TIME_KEYWORDS = ("CURRENT_TIMESTAMP", "LOCALTIMESTAMP", "NOW()")


def build_insert_statements(df: DataFrame, table: Table) -> DataFrame:
    """Build one ``INSERT`` per batch of a few hundred rows, in the ``statement`` column."""
    row = _format_row(table.all_fields)
    header = lit(_insert_header(table, table.all_fields))
    batches = pack_texts(df.select(row.alias("text")), ",\n", _ROWS_PER_STATEMENT)
    return batches.select(concat(header, "text", lit(";")).alias("statement"))


def write_seed_statement(
    df: DataFrame, table: Table, path: str, count: int, rows_per_file: int
) -> None:
    """Write rows with ids 1 to ``count`` as one statement with a header comment, omitting ids."""
    comment = f"/*\n * {table.name}: {count} rows.\n * A row's id is its place; move none.\n */\n"
    prefix = when(
        col("id") == 1, comment + _insert_header(table, table.fields)
    ).otherwise("")
    suffix = when(col("id") == count, ";").otherwise(",")
    partition_col = format_string("%012d", expr(f"(id - 1) DIV {rows_per_file}")).alias(
        "tramo"
    )
    (
        df.select(
            "id", partition_col, concat(prefix, _format_row(table.fields), suffix)
        )
        .repartition("tramo")
        .sortWithinPartitions("tramo", "id")
        .drop("id")
        .write.partitionBy("tramo")
        .text(path)
    )


def _insert_header(table: Table, fields: Sequence[Field]) -> str:
    return f"INSERT INTO {table.name}({', '.join(field.name for field in fields)}) VALUES\n"


def _format_row(fields: Sequence[Field]) -> Column:
    return concat(lit("("), concat_ws(", ", *map(_to_sql_literal, fields)), lit(")"))


def _to_sql_literal(field: Field) -> Column:
    text = (
        format_time_of_day(field.name)
        if field.time_of_day
        else col(field.name).cast("string")
    )
    if field.time_of_day or not isinstance(field.type, NumericType):
        text = concat(lit("'"), replace(text, lit("'"), lit("''")), lit("'"))
    return coalesce(text, lit("NULL"))


@dataclass(frozen=True)
class Script:
    """A SQL script whose statements are validated up front and whose rows are parsed on demand.

    ``headers`` holds the ``tabla`` and ``columns`` of each valid statement, once per chunk that
    contains its rows. ``faults`` holds one row per invalid statement.
    """

    units: DataFrame
    headers: DataFrame
    faults: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, max_row_bytes: int = MAX_UNIT_BYTES
    ) -> Script:
        units = read_units(spark, path, max_row_bytes).withColumn(
            "kind", _classify_unit()
        )
        segments = _stretches(units)
        statements = sized(_validate_statements(segments))
        valid = statements.where("sound").select("number", "linea", "tabla", "columns")
        non_empty = segments.where("rows > 0").drop(
            "marks", "first", "final", "list", "other"
        )
        salt_options = {"spread_by": CHUNK_KEY, "shaped_like": segments}
        headers = sized(
            salted_lookup(non_empty, valid, "number", how="inner", **salt_options)
        )
        with_offsets = with_running_totals(
            headers, ["tabla"], [*CHUNK_KEY, "cuts"], rows_above=sum_of("rows")
        )
        offset = expr("rows_above - rows_at AS shift")
        headers = sized(
            with_offsets.select(
                *CHUNK_KEY, "cuts", "lines_above", offset, *valid.columns[1:]
            )
        )
        error_cols = "fault.archivo", "linea", "fault.line AS linea_fila", "fault.texto"
        return cls(
            units, headers, statements.where("NOT sound").selectExpr(*error_cols)
        )

    def rows(self, condition: Column) -> DataFrame:
        """Parse the rows of the valid statements that match ``condition``.

        ``puesto`` is the 1-based row number within each table.
        """
        headers = self.headers.where(condition)
        units = self.units.where("kind IN ('row', 'last')")
        for range_filter in build_range_filters(
            headers, archivo="archivo", chunk="chunk"
        ):
            units = units.where(range_filter)
        run_rows = regexp_extract_all("run", lit(_ROW_OF_RUN))
        row_texts = coalesce(run_rows, array(regexp_extract("texto", _ROW, 1)))
        return (
            units.join(headers.drop("archivo", "block"), ["chunk", "cuts"])
            .withColumn("lines_per_row", line_breaks(col("texto")))
            .select("*", posexplode(row_texts).alias("nth", "row"))
            .select(
                *CHUNK_KEY,
                expr("at + nth AS at"),
                *("linea", "tabla", "columns", col("row").alias("texto")),
                expr("lines_above + line + nth * lines_per_row + 1 AS linea_fila"),
                expr("shift + at + nth + 1 AS puesto"),
                regexp_extract_all(concat("row", lit(",")), lit(_VALUE)).alias(
                    "literals"
                ),
            )
        )


def read_rows(
    spark: SparkSession, path: str, max_row_bytes: int = MAX_UNIT_BYTES
) -> DataFrame:
    """Read each row's ``tabla``, ``columns``, ``texto`` and ``literals`` from a file or directory.

    Sort by ``SCRIPT_ORDER`` for source order. ``linea`` is the line where the statement starts, and
    ``linea_fila`` is the row's own line. A statement that isn't a well-formed ``INSERT`` yields a
    single row with null literals and the offending text.
    """
    script = Script.read(spark, path, max_row_bytes)
    return union_all([script.rows(lit(True)), script.faults])


def _classify_unit() -> Column:
    """Classify a unit. A ``head`` precedes a column list (``names``); a ``bare`` header doesn't."""
    text = col("texto")
    return (
        when(text.rlike(r"\A\s*+;?\z"), None)
        .when(~col("intact"), "other")
        .when(text.rlike(rf"{_ROW},\s*+\z"), "row")
        .when(text.rlike(rf"{_ROW};?\z"), "last")
        .when(text.rlike(_COLUMN_LIST), "names")
        .when(text.rlike(rf"{_INSERT}\z"), "head")
        .when(text.rlike(rf"{_INSERT}values\s*+\z"), "bare")
        .otherwise("other")
    )


def _stretches(units: DataFrame) -> DataFrame:
    """Aggregate units into one segment per statement and chunk, with the statement's ``number``."""
    kind = col("kind")
    unit_info = struct(*SCRIPT_ORDER, "line", "kind", "texto")
    segments = sized(
        units.groupBy(*CHUNK_KEY, "cuts", "chunk_lines", "chunk_cuts").agg(
            count_if(kind != "row").alias("marks"),
            F.sum(when(kind.isin("row", "last"), col("size"))).alias("rows"),
            F.min(when(kind.isin("row", "last"), col("at"))).alias("rows_at"),
            F.min(when(kind.isNotNull(), unit_info)).alias("first"),
            F.max(when(kind.isNotNull(), unit_info)).alias("final"),
            F.min(when(kind.isin("names", "row", "last"), unit_info)).alias("list"),
            F.min(when(kind == "other", unit_info)).alias("other"),
        )
    )
    # Keep a chunk's totals only on its last segment, so they only offset later chunks.
    is_last_segment = col("cuts") == F.max("cuts").over(Window.partitionBy(*CHUNK_KEY))
    totals = {
        name: when(is_last_segment, col(name)) for name in ("chunk_lines", "chunk_cuts")
    }
    segments = sized(segments.withColumns({**totals, "script": lit(0)}))
    order = [*CHUNK_KEY, "cuts"]
    with_offsets = with_running_totals(
        segments, order[:1], order[1:], lines_above=sum_of("chunk_lines")
    )
    numbered = with_running_totals(
        sized(with_offsets), ["script"], order, number=sum_of("chunk_cuts")
    )
    positions = {
        name: col(name).withField("line", col(name).line + col("lines_above") + 1)
        for name in ("first", "final", "other")
    }
    return sized(
        numbered.withColumns({"number": col("number") + col("cuts"), **positions})
    )


def _validate_statements(segments: DataFrame) -> DataFrame:
    """Flag valid statements as ``sound``: a header, optional column list, rows and a final row."""
    has_column_list = expr("list.kind = 'names'")
    has_valid_structure = when(
        has_column_list, expr("first.kind = 'head' AND marks = 3")
    ).otherwise(expr("first.kind = 'bare' AND marks = 2"))
    column_list = lower(regexp_extract("list.texto", _COLUMN_LIST, 1))
    earliest_units = (F.min(name).alias(name) for name in ("first", "list", "other"))
    return (
        segments.groupBy("number")
        .agg(
            F.sum("marks").alias("marks"),
            F.max("final").alias("final"),
            *earliest_units,
        )
        .where(isnotnull("first"))
        .select(
            "number",
            (has_valid_structure & expr("final.kind = 'last'")).alias("sound"),
            col("first.line").alias("linea"),
            lower(regexp_extract("first.texto", _INSERT, 1)).alias("tabla"),
            regexp_extract_all(column_list, lit(r'[^\s,"]+'), 0).alias("columns"),
            coalesce("other", "first").alias("fault"),
        )
    )


def extract_literal_content(literal: Column) -> Column:
    """Return the text of a string or numeric literal, unquoted, or null for any other literal."""
    unquoted = replace(literal.substr(lit(2), length(literal) - 2), lit("''"), lit("'"))
    is_string, is_number = (
        literal.rlike(rf"\A(?:{regex})++\z") for regex in (_QUOTED, r"[-+.\d]")
    )
    return when(literal.startswith("'"), when(is_string, unquoted)).when(
        is_number, literal
    )


def parse_literal(
    literal: Column, content: Column, field: Field, now: datetime
) -> Column:
    """Parse a literal for ``field``, returning null on failure. A null literal is an omitted value.

    ``content`` is referenced many times, so pass a precomputed column.
    """
    value = parse_value(content, field, microseconds=True)
    if field.type not in (DATE, TIMESTAMP):
        return value
    now_ts = lit(now.isoformat()).cast("timestamp_ntz")
    keyword = _keyword(literal)
    now_keywords = [
        *_CURRENT_TIME_KEYWORDS,
        *(["DEFAULT"] if field.defaults_to_clock else []),
    ]
    return (
        when(content.isNotNull(), value)
        .when(keyword.isin(now_keywords), now_ts.cast(field.type))
        .when(keyword == "CURRENT_DATE", to_date(now_ts).cast(field.type))
    )


def is_null_literal(literal: Column) -> Column:
    return _keyword(literal).isin("NULL", "DEFAULT")


def _keyword(literal: Column) -> Column:
    return upper(coalesce(literal, lit("DEFAULT")))
