"""Distributed lexer that splits SQL text of any size into *units* and strips comments.

A unit is a parenthesized list plus the text up to the next list, such as ``(1, 'a'),``, or the text
from the start of a statement to its first list. A semicolon always ends a unit.

The text is read as records delimited by ``(``, so neither a statement nor a line has to fit in one
task. The lexer state at the start of a chunk of records (code, string or comment, plus the nesting
depth) depends on all preceding text. Each chunk is therefore first reduced to a state transition
table, and a prefix scan over those tables yields its actual entry state.

Nearly all units in a large script are plain rows. These are grouped into *runs*, so the overhead
scales with the number of chunks and statements rather than rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    every,
    floor,
    get,
    greatest,
    instr,
    is_valid_utf8,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from gymfold.operators.automata import compute_entry_states
from gymfold.operators.joins import lookup
from gymfold.operators.packing import pack_texts
from gymfold.operators.running import count_of, with_running_totals
from gymfold.sources.scratch import stage_with_metrics, sized, stage, with_size_bound

CHUNK_KEY = ("archivo", "block", "chunk")
# A larger unit is assumed to be malformed, with an unclosed quote or parenthesis.
MAX_UNIT_BYTES = 256 << 20

_RECORDS_PER_CHUNK = 1024
# Readers buffer up to a full row group, so keep row groups small for long strings.
_LONG_TEXT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": "512",
}

# Possessive quantifiers keep matching linear and avoid stack overflows. A quote opens a string
# only where a value can start, so the lexer recovers quickly from a stray quote.
_OPEN_STRING = r"(?<=[\s,(=/])'(?:[^']++|'')*+"
_OPEN_BLOCK_COMMENT = r"/\*(?:[^*]++|\*(?!/))*+"
_OPEN_LINE_COMMENT = r"--[^\n]*+"
_STRING_LITERAL = rf"{_OPEN_STRING}'?+"
_COMMENT = rf"{_OPEN_BLOCK_COMMENT}(?:\*/)?+|{_OPEN_LINE_COMMENT}"
_CODE = r"[^'();/-]++|/(?!\*)|-(?!-)|(?<![\s,(=/])'"
_FLAT_TOKEN = rf"{_CODE}|{_STRING_LITERAL}|{_COMMENT}"
_TERMINATED_STATEMENT = rf"\A(?:{_FLAT_TOKEN}|[()])*+;"
_COMPLETE_TOKENS = (
    rf"(?:{_CODE}|{_OPEN_STRING}'|{_OPEN_BLOCK_COMMENT}\*/|{_OPEN_LINE_COMMENT}\n)++"
)
# A single-line row and its trailing comma, with no comments, nested parentheses or stray quotes.
_PLAIN_ROW = r"\((?:[^'();/\n-]++|(?<=[\s,(=])'(?:[^'\n]++|'')*+'|-(?!-))*+\),[ \t\r]*+"
# The rows of a run are either one per line or all on the same line.
_PLAIN_ROW_RUN = "|".join(
    rf"(?:{_PLAIN_ROW}{sep}(?=\())++" for sep in (r"\n[ \t]*+", "")
)

# Prefixes that restore each lexer mode: code, string, block comment and line comment.
_OPENERS = ["  ", " '", "/*", "--"]
_MAX_DEPTH = 3
# A state is encoded as (depth + 1) * 4 + mode. Every chunk is prefixed with the "(" delimiter that
# preceded its first record. No delimiter precedes a file, so it starts at depth -1.
_NUM_STATES = len(_OPENERS) * (_MAX_DEPTH + 2)
_START_STATE = 0


def read_units(
    spark: SparkSession, path: str, max_bytes: int = MAX_UNIT_BYTES
) -> DataFrame:
    """Read each unit's ``texto`` from a file or directory, keyed by ``CHUNK_KEY`` and index ``at``.

    ``intact`` is false if a unit is invalid UTF-8 or exceeds ``max_bytes``; oversized units are
    truncated. ``line`` and ``cuts`` count the line breaks and statement boundaries (starts and
    ends) from the start of the chunk to the start of the unit. ``chunk_lines`` and ``chunk_cuts``
    are the totals for the chunk. Some units are blank.

    A plain row may represent a run of ``size`` units, whose full text is then in ``run``.
    """
    chunks = stage(_read_chunks(spark, path), **_LONG_TEXT_WRITE_OPTIONS)
    transitions = chunks.select(
        *CHUNK_KEY, _state_transitions(col("text")).alias("moves")
    )
    states = stage(
        compute_entry_states(transitions, *CHUNK_KEY, _START_STATE).select(
            "chunk", "state"
        )
    )
    parts = _split_chunks(chunks.join(states, "chunk", "left"))
    is_complete = col("begins") & col("ends")
    parts, metrics = stage_with_metrics(
        parts, count_if(~is_complete).alias("broken"), **_LONG_TEXT_WRITE_OPTIONS
    )
    units = parts.where(is_complete)
    if metrics["broken"]:
        units = units.union(
            _reassemble_units(
                with_size_bound(parts.where(~is_complete), metrics["broken"]), max_bytes
            )
        )
    return units.drop("begins", "ends")


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``text`` of each chunk. ``chunk`` ids are unique and increase within a block."""
    records = spark.read.text(path, lineSep="(", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("archivo"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("chunk"),
        col("value").alias("text"),
    )
    chunks = pack_texts(records, "(", _RECORDS_PER_CHUNK, by=CHUNK_KEY[:2])
    return chunks.withColumn("text", concat(lit("("), "text"))


def _state_transitions(text: Column) -> Column:
    """Build a chunk's transition table: an array of exit states indexed by entry state."""

    def extract_delimiters(opener: str, body: Column = text) -> Column:
        """Keep semicolons and parentheses in code, minus innermost pairs; mark any open token."""
        skipped = rf"(?:{_COMPLETE_TOKENS}|\((?:{_COMPLETE_TOKENS})?+\))++"
        unclosed = r"(?s)(?:(['/-]).*+)"
        return regexp_replace(concat(lit(opener), body), f"{skipped}|{unclosed}", "$1")

    def summarize(delimiters: Column) -> Column:
        since_semicolon = regexp_extract(delimiters, r"(?:;|\A)[^;]*+\z", 0)
        mode = instr(lit("'/-"), right(concat(lit(" "), delimiters), lit(1)))
        return struct(split(since_semicolon, "").alias("marks"), mode.alias("mode"))

    def update_depth(depth: Column, delimiter: Column) -> Column:
        return (
            when(delimiter == "(", least(depth + 1, lit(_MAX_DEPTH)))
            .when(delimiter == ")", greatest(depth - 1, lit(0)))
            .when(delimiter == ";", 0)
            .otherwise(depth)
        )

    def build_transitions(summaries: Column) -> Column:
        def get_exit_state(state: Column) -> Column:
            index = when(state == _START_STATE, len(_OPENERS)).otherwise(
                state % len(_OPENERS)
            )
            summary = get(summaries, index)
            depth = greatest(_nesting_depth(state), lit(0))
            return (aggregate(summary.marks, depth, update_depth) + 1) * len(
                _OPENERS
            ) + summary.mode

        return transform(sequence(lit(0), lit(_NUM_STATES - 1)), get_exit_state)

    at_file_start = when(
        col("block") == 0, extract_delimiters(_OPENERS[0], substr(text, lit(2)))
    )
    summaries = transform(
        array(*map(extract_delimiters, _OPENERS), at_file_start.otherwise("")),
        summarize,
    )
    return _bind_once(summaries, build_transitions)


def _split_chunks(chunks: DataFrame) -> DataFrame:
    """Split chunks into parts. A part with both ``begins`` and ``ends`` set is a complete unit."""
    list_pattern = rf"\((?:{_FLAT_TOKEN}|\()*+\)?+"
    for _ in range(_MAX_DEPTH - 1):
        list_pattern = rf"\((?:{_FLAT_TOKEN}|{list_pattern})*+\)?+"
    unit_pattern = rf"(?!\z)(?:{list_pattern})?+(?:{_FLAT_TOKEN}|\))*+;?+"

    state = col("state")
    mode = col("state") % len(_OPENERS)
    depth = _nesting_depth(col("state"))
    starts_mid_unit = ~_is_between_units(state)
    prefix = concat(repeat(lit("("), depth), get(lit(_OPENERS), mode))
    text = when(starts_mid_unit, concat(prefix, "text")).otherwise(
        substr("text", 1 - depth)
    )
    code_before_comment = rf"\G((?:{_CODE}|{_STRING_LITERAL}|[();])*+)(?:{_COMMENT})"
    # A chunk's first and last parts may belong to longer units, so they are excluded from runs.
    with_runs = regexp_extract_all(
        text, lit(rf"(?!\A)(?:{_PLAIN_ROW_RUN})|{unit_pattern}"), 0
    )
    without_runs = regexp_extract_all(text, lit(unit_pattern), 0)
    is_utf8 = is_valid_utf8("text")

    def is_run(raw: Column) -> Column:
        return raw.rlike(rf"\A{_PLAIN_ROW}\s*+\(")

    def clean_part(raw: Column) -> Column:
        first_row = regexp_extract(raw, rf"\A{_PLAIN_ROW}\s*+", 0)
        return when(is_run(raw), first_row).otherwise(
            regexp_replace(raw, code_before_comment, "$1 ")
        )

    def count_units(raw: Column) -> Column:
        fast_count = when(~is_run(raw), 1).when(raw.contains("\n"), line_breaks(raw))
        return fast_count.otherwise(regexp_count(raw, lit(_PLAIN_ROW)))

    tokenized = chunks.select(
        *CHUNK_KEY,
        starts_mid_unit.alias("resumes"),
        (depth + when(mode < 2, 2).otherwise(0)).alias("context"),
        is_utf8.alias("utf8"),
        when(is_utf8, with_runs).otherwise(without_runs).alias("raw"),
    ).withColumns(
        {"clean": transform("raw", clean_part), "size": transform("raw", count_units)}
    )

    def starts_statement(cleaned: Column, index: Column) -> Column:
        return (((index > 0) | ~col("resumes")) & cleaned.rlike(r"\A\s*+[^\s(;]")).cast(
            "int"
        )

    def count_boundaries(cleaned: Column, index: Column) -> Column:
        ends_statement = cleaned.endswith(";") & cleaned.rlike(_TERMINATED_STATEMENT)
        return starts_statement(cleaned, index) + ends_statement.cast("int")

    last_with_delimiter = concat(element_at("raw", -1), lit("("))
    with_offsets = tokenized.withColumns(
        {
            "places": _prefix_sums(col("size")),
            "lines": _prefix_sums(transform("raw", line_breaks)),
            "counts": _prefix_sums(transform("clean", count_boundaries)),
            "open": regexp_count(last_with_delimiter, lit(unit_pattern)) == 1,
        }
    )
    zipped = arrays_zip("raw", "clean", "size", "places", "lines", "counts")
    exploded = with_offsets.select(
        *CHUNK_KEY,
        *("resumes", "context", "utf8"),
        when(col("open"), size("raw") - 1).alias("open_at"),
        element_at("lines", -1).alias("chunk_lines"),
        element_at("counts", -1).alias("chunk_cuts"),
        F.slice(zipped, 1, size("raw")).alias("parts"),
    ).select("*", posexplode_outer("parts").alias("at", "part"))

    part, index = col("part"), col("at")
    starts_unit = (index > 0) | ~col("resumes")
    leading_trivia = regexp_extract(part.raw, rf"\A(?:\s++|{_COMMENT})*+", 0)
    return exploded.select(
        *CHUNK_KEY,
        part.places.alias("at"),
        part.size.alias("size"),
        when(part.size > 1, part.raw).alias("run"),
        substr(part.clean, when(starts_unit, 1).otherwise(col("context") + 1)).alias(
            "texto"
        ),
        (col("utf8") | ~part.clean.contains("\ufffd")).alias("intact"),
        (part.lines + line_breaks(leading_trivia)).alias("line"),
        (part.counts + starts_statement(part.clean, index)).alias("cuts"),
        "chunk_lines",
        "chunk_cuts",
        starts_unit.alias("begins"),
        (~index.eqNullSafe(col("open_at"))).alias("ends"),
    )


def _reassemble_units(parts: DataFrame, max_bytes: int) -> DataFrame:
    """Merge the text of each unit that spans chunks into its first part, and blank the others."""
    numbered = with_running_totals(
        parts, CHUNK_KEY[:1], [*CHUNK_KEY[1:], "at"], unit=count_of(col("begins"))
    )
    numbered = sized(
        numbered.withColumn("unit", col("unit") + col("begins").cast("int"))
    )
    # Drop the single space that a long comment leaves for each chunk it fills.
    unit_key = ("archivo", "unit")
    content = numbered.where("begins OR texto != ' '")
    sizes = content.groupBy(*unit_key).agg(F.sum(octet_length("texto")).alias("bytes"))
    sorted_texts = sort_array(collect_list(struct(*CHUNK_KEY[1:], "texto")))["texto"]
    units = (
        lookup(
            content, sizes.where(col("bytes") <= max_bytes), *unit_key, how="left_semi"
        )
        .groupBy(*unit_key)
        .agg(
            array_join(sorted_texts, "").alias("whole"),
            every("intact").alias("all_intact"),
        )
    )
    updates = {
        "texto": coalesce("whole", "texto"),
        "intact": col("all_intact").eqNullSafe(True),
    }
    first_parts = (
        numbered.where("begins")
        .join(units, list(unit_key), "left")
        .withColumns(updates)
    )
    continuations = numbered.where("NOT begins").withColumn("texto", lit(""))
    return first_parts.select(*parts.columns).union(
        continuations.select(*parts.columns)
    )


def _nesting_depth(state: Column) -> Column:
    return floor(state / len(_OPENERS)).cast("int") - 1


def _is_between_units(state: Column) -> Column:
    return state.isin(_START_STATE, len(_OPENERS))


def line_breaks(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit("\n")))


def _prefix_sums(counts: Column) -> Column:
    """Return the prefix sums of an array, starting with 0."""
    return aggregate(
        counts, array(lit(0)), lambda acc, n: array_append(acc, element_at(acc, -1) + n)
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
