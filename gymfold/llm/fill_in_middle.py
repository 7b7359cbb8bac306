"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), and its inverse.

A text is split into a prefix, a middle and a suffix, and the middle is moved to the end, so that a
left-to-right model learns infilling. Splits fall between *units*. One ``fullmatch`` of ``(unit)*``
captures every repetition, so the capture end positions give the unit count and both offsets.

All random values are derived from a hash of the seed and the document id, so they are deterministic
across partitionings and task retries. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from itertools import permutations, product

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    left,
    lit,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from gymfold.llm.corpus import columns_except
from gymfold.operators.constraints import any_of

CODE_POINT = r"."
GRAPHEME = r"\X"
WORD = r"\S+\s*|\s+"
LINE = r"[^\n]*\n|.+"

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_SPLIT_COLUMNS = ("n", "prefix_chars", "middle_chars")
_RESULT_COLUMNS = (*_SPLIT_COLUMNS, "form", "output")
# The regex engine discards its backtracking state after this many units, keeping only the captures.
_UNITS_PER_RUN = 4096


@dataclass(frozen=True)
class Sentinels:
    """The sentinel tokens that precede the three parts.

    No token may contain another, or start with a proper suffix of any token, including itself.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_nested = any(a in b for a, b in permutations(tokens, 2))
        suffixes = [token[start:] for token in tokens for start in range(1, len(token))]
        if has_nested or any(
            token.startswith(suffix) for token, suffix in product(tokens, suffixes)
        ):
            raise ValueError(
                "Sentinels that can overlap would make an output ambiguous."
            )


def fill_in_middle(
    docs: DataFrame,
    *,
    unit: str = CODE_POINT,
    percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply FIM to about ``percent`` of the texts, using ``spm`` for ``suffix_first_percent`` of those.

    Returns the ``keep`` columns of each row, followed by ``n`` (the number of units in ``text``),
    ``form``, ``prefix_chars`` and ``middle_chars`` (in code points, null if the form is ``plain``)
    and ``output``. Each split point is uniform over the ``n + 1`` boundaries, so any part may be empty.

    ``unit`` is a ``regex`` library pattern that must not match the empty string. Where it doesn't
    match, a single code point counts as a unit, so every text can be split. Even very long texts
    are matched in full, using about 60 bytes of memory per unit.

    A null text is treated as empty. Texts that are empty or contain a sentinel stay ``plain``. A
    null ``doc_id`` is hashed as the empty string. Duplicate rows get identical results, empty input
    gives empty output, and input columns with the same names as the result columns are replaced.
    """
    if not (0 <= percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise ValueError("A percentage lies between 0 and 100.")
    text_or_empty = coalesce(col("text").cast("string"), lit(""))
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    hashed_docs = docs.select(
        struct(*columns_except(keep, _RESULT_COLUMNS)).alias("row"),
        text_or_empty.alias("text"),
        sha2(concat(lit(f"{seed}:"), doc_id), 256).alias("digest"),
    )
    first_hash, second_hash, sample_hash, order_hash = (
        conv(substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    )
    text = col("text")
    is_ineligible = (text == "") | any_of(
        text.contains(token) for token in astuple(sentinels)
    )
    form = (
        when(is_ineligible | (sample_hash % 100 >= percent), PLAIN)
        .when(order_hash % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    split_docs = hashed_docs.withColumns(
        {"cuts": _make_splitter(unit)(text, first_hash, second_hash), "form": form}
    )
    lengths = (
        when(col("form") != PLAIN, col("cuts")[name]).alias(name)
        for name in _SPLIT_COLUMNS[1:]
    )
    return split_docs.select(
        "row.*",
        "cuts.n",
        "form",
        *lengths,
        _format_fim_output(sentinels).alias("output"),
    )


def restore_text(
    output: str = "output", form: str = "form", sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the text from the named ``fill_in_middle`` columns; null for an unknown form."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return substring_index(substring_index(output, end_token, 1), start_token, -1)

    prefix, suffix, middle = astuple(sentinels)
    middle_text = substring_index(output, middle, -1)
    from_prefix_first = concat(
        extract_between(prefix, suffix), middle_text, extract_between(suffix, middle)
    )
    from_suffix_first = concat(
        extract_between(prefix, middle), middle_text, extract_between(suffix, prefix)
    )
    return (
        when(col(form) == PLAIN, col(output))
        .when(col(form) == PREFIX_FIRST, from_prefix_first)
        .when(col(form) == SUFFIX_FIRST, from_suffix_first)
    )


def _make_splitter(unit: str) -> Callable[..., Column]:
    """Build a UDF mapping a text and two hashes to its unit count and prefix and middle lengths."""
    if regex.fullmatch(unit, ""):
        raise ValueError("A unit can't be empty text.")
    unit_pattern = unit if unit == CODE_POINT else f"(?:{unit})|."
    text_regex = regex.compile(
        f"(?>({unit_pattern}){{1,{_UNITS_PER_RUN}}})*", regex.DOTALL
    )
    result_type = pa.struct([(name, pa.int64()) for name in _SPLIT_COLUMNS])

    def split_text(text: str, *hashes: int) -> tuple[int, int, int]:
        unit_ends = text_regex.fullmatch(text).ends(1)
        boundaries = sorted(value % (len(unit_ends) + 1) for value in hashes)
        start, end = (
            unit_ends[boundary - 1] if boundary else 0 for boundary in boundaries
        )
        return len(unit_ends), start, end - start

    def split_batch(
        texts: pa.Array, first_hashes: pa.Array, second_hashes: pa.Array
    ) -> pa.Array:
        strings = (text.as_py() for text in texts)
        return pa.array(
            list(
                map(
                    split_text,
                    strings,
                    first_hashes.to_pylist(),
                    second_hashes.to_pylist(),
                )
            ),
            result_type,
        )

    return arrow_udf(split_batch, ", ".join(f"{name} long" for name in _SPLIT_COLUMNS))


def _format_fim_output(sentinels: Sentinels) -> Column:
    prefix_len, middle_len = (
        col("cuts")[name].cast("int") for name in _SPLIT_COLUMNS[1:]
    )
    prefix = lit(sentinels.prefix), left("text", prefix_len)
    middle = lit(sentinels.middle), substr("text", prefix_len + 1, middle_len)
    suffix = lit(sentinels.suffix), substr("text", prefix_len + middle_len + 1)
    return (
        when(col("form") == PREFIX_FIRST, concat(*prefix, *suffix, *middle))
        .when(col("form") == SUFFIX_FIRST, concat(*suffix, *prefix, *middle))
        .otherwise(col("text"))
    )
