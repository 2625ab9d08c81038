"""Helpers to avoid name collisions between input and internal columns, plus shared SQL expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import literal, select_columns, quote_identifier

_STASH_PREFIX = "_given_"

# Join key for attaching results to documents. Never null, and distinguishes texts that share an id.
DOCUMENT_KEY = {"id_hash": "xxhash64(doc_id)", "text_hash": "xxhash64(text)"}


def stashed_column(name: str) -> str:
    """Return the quoted SQL identifier of a column renamed by `stash_columns`."""
    return quote_identifier(_STASH_PREFIX + name)


def stash_columns(rows: DataFrame, /, **inputs: str) -> DataFrame:
    """Prefix all columns of `rows` and add the `inputs` expressions. See `restore_columns`."""
    stashed_exprs = (
        f"{quote_identifier(name)} AS {stashed_column(name)}" for name in rows.columns
    )
    return select_columns(rows, *stashed_exprs, **inputs)


def restore_columns(rows: DataFrame, /, **outputs: str) -> DataFrame:
    """Select the stashed columns under their original names, adding or overwriting `outputs`."""
    original_names = [
        name.removeprefix(_STASH_PREFIX)
        for name in rows.columns
        if name.startswith(_STASH_PREFIX)
    ]
    columns = [
        (
            f"{outputs.pop(name.lower())} AS {name.lower()}"
            if name.lower() in outputs
            else f"{stashed_column(name)} AS {quote_identifier(name)}"
        )
        for name in original_names
    ]
    return select_columns(rows, *columns, **outputs)


def extract_all_matches(text: str, pattern: str) -> str:
    """Return SQL that extracts all leftmost non-overlapping regex matches; null text yields none."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(pattern)}, 0)"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases ASCII letters and leaves all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
