"""Format-preserving pseudonymization of PII in text, using only Spark expressions.

Each validated value is replaced using a keyed permutation over all values of its format. The
mapping is deterministic and one-to-one across documents and runs, and requires no lookup table or
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillcast.functions.columns import named
from tillcast.llm.feistel import let, permute
from tillcast.llm.pii_formats import (
    FORMATS,
    PREFILTER_PATTERN,
    VALUE_START,
    PiiFormat,
    interleave,
)
from tillcast.llm.texts import with_fields

PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))


def pseudonymize(
    docs: DataFrame, key: str, text: str = "text", kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Replace PII in `text` with pseudonyms and list the kind of each replacement in `pii_kinds`.

    A pseudonym keeps the original's length and punctuation and passes the same validation: check
    digits are correct, octets are at most 255, and dates are valid and fall in 1900 to 2099. Card
    networks, country codes, top-level domains and non-ASCII letters are preserved. Matches that
    fail validation are unchanged. On average, one value in each format's domain maps to itself.

    Anyone with `key`, or its digest from a query plan, can recover the originals (see
    `depseudonymize`).

    Null and empty texts are unchanged and get an empty `pii_kinds`. Texts are scanned in full
    regardless of length. Where formats overlap, the leftmost match takes precedence, with ties
    broken by order in FORMATS. Duplicate rows get identical texts, and empty input produces empty
    output. Other columns are preserved, except that an existing `pii_kinds` is replaced.
    """
    return _rewrite_pii(docs, key, text, kinds, inverse=False)


def depseudonymize(
    docs: DataFrame, key: str, text: str = "text", kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Reverse `pseudonymize`, given the same key and kinds."""
    return _rewrite_pii(docs, key, text, kinds, inverse=True)


def _rewrite_pii(
    docs: DataFrame, key: str, text: str, kinds: Collection[str], inverse: bool
) -> DataFrame:
    if not key or not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(f"Give a key, and some of the kinds {PII_KINDS}")
    formats = [fmt for fmt in FORMATS if fmt.kind in kinds]
    pattern = f"{VALUE_START}(?:{'|'.join(fmt.pattern for fmt in formats)})"
    original = named(text)
    digest = lit(sha256(key.encode()).hexdigest())

    def apply_replacements(replacements: Column) -> Column:
        rewritten = interleave(split(original, pattern), replacements["text"])
        return struct(
            when(size(replacements) > 0, rewritten).otherwise(original).alias(text),
            array_compact(replacements["kind"]).alias("pii_kinds"),
        )

    matches = when(
        original.rlike(PREFILTER_PATTERN), regexp_extract_all(original, lit(pattern), 0)
    )
    replacements = transform(
        matches.otherwise(array()),
        lambda match: _replacement(match, formats, digest, inverse),
    )
    return with_fields(docs, let(replacements, apply_replacements))


def _replacement(
    match: Column, formats: Sequence[PiiFormat], key: Column, inverse: bool
) -> Column:
    """Return the replacement `text` and `kind`, or the match and a null kind if it is invalid."""

    def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
        first, *others = [
            (match.rlike(f"^(?:{fmt.pattern})$"), build_expr(fmt)) for fmt in formats
        ]
        return reduce(lambda acc, case: acc.when(*case), others, when(*first))

    def permute_digits(digits: Column) -> Column:
        values = transform(digits, lambda digit: digit["number"] - digit["low"])
        radices = transform(digits, lambda digit: digit["high"] - digit["low"] + 1)
        permuted = let(
            radices,
            lambda bound_radices: permute(values, bound_radices, key, kind, inverse),
        )
        return zip_with(permuted, digits["low"], lambda value, low: value + low)

    def build_replacement(digits: Column) -> Column:
        formatted = let(
            permute_digits(digits),
            lambda numbers: dispatch_by_format(lambda fmt: fmt.write(match, numbers)),
        )
        return struct(
            when(digits.isNotNull(), formatted).otherwise(match).alias("text"),
            when(digits.isNotNull(), kind).alias("kind"),
        )

    kind = dispatch_by_format(lambda fmt: lit(fmt.kind))
    return let(dispatch_by_format(lambda fmt: fmt.read(match)), build_replacement)
