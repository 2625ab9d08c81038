"""PII detection in Spark SQL using regex matching, checksum validation and context scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import with_columns, literal
from ledgerloom.llm.columns import extract_all_matches, restore_columns, stash_columns

MIN_SCORE = 0.5

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_CONTEXT_GAIN, _CONTEXT_LOSS = 0.3, 0.2
# Context words that suggest a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sku",
    "tracking",
    "version",
)
_SPAN_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double, value: string>>"


def _extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def _weighted_digit_sum(value: str, term_expr: str) -> str:
    """Return SQL that sums `term_expr` over each `digit` and its `place` (0 is the rightmost)."""
    digits = f"transform({extract_all_matches(f'reverse({value})', '[0-9]')}, digit -> int(digit))"
    return f"aggregate(transform({digits}, (digit, place) -> {term_expr}), 0, (sum, term) -> sum + term)"


def passes_luhn(value: str) -> str:
    """Return a SQL predicate that checks for 13 to 19 digits with a valid Luhn check digit."""
    term_expr = "if(place % 2 = 0, digit, digit * 2 - if(digit > 4, 9, 0))"
    has_valid_length = f"length({_extract_digits(value)}) BETWEEN 13 AND 19"
    return f"if({has_valid_length}, {_weighted_digit_sum(value, term_expr)} % 10 = 0, false)"


def passes_mod_97(value: str) -> str:
    """Return a SQL predicate that validates the check digits of an IBAN.

    The value must consist of uppercase letters, digits and spaces.
    """
    rotated = extract_all_matches(
        f"concat(substr({value}, 5), left({value}, 4))", "[0-9A-Z]"
    )
    step = "(rest * if(c <= '9', 10, 100) + int(conv(c, 36, 10)))"
    return f"aggregate({rotated}, 0, (rest, c) -> {step} % 97) = 1"


def passes_routing_check(value: str) -> str:
    """Return a SQL predicate that validates the check digit of a nine-digit US routing number."""
    return f"{_weighted_digit_sum(value, 'digit * array(1, 7, 3)[place % 3]')} % 10 = 0"


def _is_ipv4(value: str) -> str:
    return f"forall(split({value}, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"


def _is_valid_phone_length(value: str) -> str:
    return f"length({_extract_digits(value)}) BETWEEN 9 AND 15"


def _is_valid_ssn(value: str) -> str:
    return f"NOT {value} RLIKE '^(000|666|9)|-00-|0000$'"


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one PII type.

    A match of `pattern` must satisfy the SQL predicate built by `validator`, if set. Its base
    `score` is boosted when a `context` word appears nearby. `trigger` is a character class used as
    a prefilter: texts that contain none of its characters are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    validator: Callable[[str], str] | None = None
    trigger: str = "0-9"


def _with_token_boundaries(pattern: str) -> str:
    return rf"(?<![\w+.:-]){pattern}(?![.:-]?\w)"


# Quantifiers are possessive and only match from the start of a run, so very long runs take linear
# time and cannot overflow the stack. The first four recognisers score high enough that negative
# context cannot push them below MIN_SCORE; the last three need a context word to reach it.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        ("contact", "courriel", "correo", "email", "mail"),
        trigger="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        0.7,
        ("address", "client", "host", "ip", "server"),
        _is_ipv4,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        ("amex", "card", "carte", "credit", "karte", "mastercard", "tarjeta", "visa"),
        passes_luhn,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        ("call", "fax", "mobile", "phone", "tel", "telefon", "telephone"),
        _is_valid_phone_length,
    ),
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.8,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
        passes_mod_97,
    ),
    Recogniser(
        "ssn",
        _with_token_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        0.4,
        ("social security", "ssn", "taxpayer"),
        _is_valid_ssn,
    ),
    Recogniser(
        "routing_number",
        _with_token_boundaries("[0-9]{9}"),
        0.3,
        ("aba", "routing"),
        passes_routing_check,
    ),
    Recogniser(
        "local_phone",
        _with_token_boundaries(
            r"(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        ),
        0.3,
        ("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
    ),
)


def _prefix_scan(values: str, combine_fn: str) -> str:
    """Return SQL for an inclusive prefix scan of an array using `combine_fn`, starting from 0.

    Spark copies an array on every append, so the scan runs in blocks to avoid quadratic time.
    """
    block_size = f"int(sqrt(size({values})) + 1)"
    initial = f"aggregate(slice({values}, 1, at), 0L, (so_far, value) -> {combine_fn}(so_far, value))"
    append_fn = f"(done, value) -> concat(done, array({combine_fn}(element_at(done, -1), value)))"
    block_scan = f"aggregate(slice({values}, at + 1, {block_size}), array({initial}), {append_fn})"
    block_starts = f"sequence(0, greatest(size({values}) - 1, 0), {block_size})"
    return f"flatten(transform({block_starts}, at -> slice({block_scan}, 2, {block_size})))"


def _contains_any_word(text: str, words: Sequence[str]) -> str:
    return (
        f"int({text} RLIKE {literal(rf'(?i)\b(?:{"|".join(words)})\b')})"
        if words
        else "0"
    )


def _build_spans(
    recogniser: Recogniser, matches: str, gaps: str, min_score: float
) -> str:
    """Return SQL that builds a recogniser's spans from its matches and the text between them.

    Spark has no function that returns all match offsets, so they are a cumulative sum of lengths.
    """
    before = f"slice({gaps}, 1, size({matches}))"
    after = f"slice({gaps}, 2, size({matches}))"
    lengths = f"zip_with({before}, {matches}, (gap, hit) -> length(gap) + length(hit))"
    ends = (
        f"transform(array({lengths}), steps -> {_prefix_scan('steps', 'try_add')})[0]"
    )
    context = (
        f"concat(right(lead, {_CONTEXT_BEFORE}), ' ', left(tail, {_CONTEXT_AFTER}))"
    )
    score = (
        f"least(round({literal(recogniser.score)}"
        f" + {literal(_CONTEXT_GAIN)} * {_contains_any_word(context, recogniser.context)}"
        f" - {literal(_CONTEXT_LOSS)} * {_contains_any_word(context, _NEGATIVE_CONTEXT_WORDS)}, 6), 1D)"
    )
    scores = f"zip_with({before}, {after}, (lead, tail) -> {score})"
    value, end, score = (f"hit.`{field}`" for field in (matches, 1, 2))
    span = f"struct({literal(recogniser.kind)}, {end} - length({value}), {end}, {score}, {value})"
    candidates = f"transform(arrays_zip({matches}, {ends}, {scores}), hit -> {span})"
    is_valid = recogniser.validator("span.value") if recogniser.validator else "true"
    is_accepted = f"span.score >= {literal(float(min_score))} AND {is_valid}"
    accepted_spans = (
        f"filter(CAST({candidates} AS {_SPAN_TYPE}), span -> {is_accepted})"
    )
    return f"if({gaps} IS NULL, array(), {accepted_spans})"


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Detect PII in `text` and add `spans`, each with `kind`, `start`, `end`, `score` and `value`.

    Spans are ordered by recogniser, then by start. Offsets are zero-based code point positions with
    an exclusive end. Each recogniser takes the leftmost non-overlapping matches and drops those
    that fail validation or score below `min_score`. Spans of different kinds may overlap. Null or
    empty text yields no spans. No shuffle is required.
    """
    trigger_cols = {
        recogniser.trigger: f"trigger_{i}" for i, recogniser in enumerate(recognisers)
    }
    df = with_columns(
        stash_columns(docs, text="text"),
        **{
            name: f"text RLIKE {literal(f'[{trigger}]')}"
            for trigger, name in trigger_cols.items()
        },
    )
    match_exprs, gap_exprs, span_exprs = {}, {}, []
    for i, recogniser in enumerate(recognisers):
        matches_col = f"matches_{i}"
        gaps_col = f"gaps_{i}"
        match_exprs[matches_col] = (
            f"if({trigger_cols[recogniser.trigger]}, {extract_all_matches('text', recogniser.pattern)}, NULL)"
        )
        gap_exprs[gaps_col] = (
            f"if(size({matches_col}) > 0, split(text, {literal(recogniser.pattern)}, -1), NULL)"
        )
        span_exprs.append(_build_spans(recogniser, matches_col, gaps_col, min_score))
    return restore_columns(
        with_columns(with_columns(df, **match_exprs), **gap_exprs),
        spans=f"concat({', '.join(span_exprs)})",
    )


def mask_personal_data(docs_with_spans: DataFrame) -> DataFrame:
    """Replace the `spans` from `find_personal_data` in `text` with placeholders such as `<EMAIL>`.

    Overlapping spans are merged and take the first span's kind. Text without spans is unchanged.
    """
    sorted_spans = (
        "sort_array(transform(spans, span -> struct(span.start, span.end, span.kind)))"
    )
    df = stash_columns(docs_with_spans, text="text", spans=sorted_spans)
    df = with_columns(
        df, letters="if(size(spans) > 0, split(text, ''), NULL)", ends="spans.end"
    )
    df = with_columns(
        df, reached=f"concat(array(0L), {_prefix_scan('ends', 'greatest')})"
    )
    gap_end = "coalesce(span.start, size(letters))"
    gap_text = f"array_join(slice(letters, int(at) + 1, int({gap_end} - at)), '')"
    segment = f"if({gap_end} >= at, concat_ws('', {gap_text}, '<' || upper(span.kind) || '>'), '')"
    masked_text = f"array_join(zip_with(reached, spans, (at, span) -> {segment}), '')"
    return restore_columns(df, text=f"if(letters IS NULL, text, {masked_text})")
