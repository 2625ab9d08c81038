"""Character-by-character SQL dump parser, used as a reference for testing the Spark job."""

import re

from ledgerloom.schemas import EXPORT_NAMES

_TUPLE_PATTERN = r"\((?:[qdw](?:,[qdw])*)?\)"


def tokenize_statements(text: str):
    """Yield each terminated INSERT statement as a list of (kind, text) tokens.

    The kind is q (single-quoted), d (double-quoted), w (word) or the punctuation character itself.
    """
    pos = 0
    while (pos := text.find("INSERT INTO", pos)) >= 0:
        pos, tokens = pos + len("INSERT INTO"), []
        while pos < len(text) and text[pos] != ";":
            char, pos = text[pos], pos + 1
            if char in "'\"":
                value, quote_start = [], pos - 1
                while pos < len(text) and (
                    text[pos] != char or text[pos : pos + 2] == char * 2
                ):
                    pos += text[pos] in ("\\", char)
                    value.append(text[pos : pos + 1])
                    pos += 1
                pos += 1
                tokens.append(
                    ("q", "".join(value))
                    if char == "'"
                    else ("d", text[quote_start:pos])
                )
            elif char in "(),":
                tokens.append((char, char))
            elif not char.isspace():
                continues_word = (
                    tokens and tokens[-1][0] == "w" and not text[pos - 2].isspace()
                )
                tokens.append(("w", (tokens.pop()[1] if continues_word else "") + char))
        if pos < len(text):
            yield tokens


def parse_dump(dump_id: int, text: str) -> list[dict]:
    tuples = []
    for tokens in tokenize_statements(text):
        kinds, lexemes = "".join(kind for kind, _ in tokens), [
            lexeme for _, lexeme in tokens
        ]
        match = re.fullmatch(
            rf"w(\([dw](?:,[dw])*\))?(w){_TUPLE_PATTERN}(?:,{_TUPLE_PATTERN})*", kinds
        )
        if not match or lexemes[match.start(2)].upper() != "VALUES":
            continue
        table_name, *column_names = (
            lexeme.strip('`"') for lexeme in lexemes[: match.start(2) : 2]
        )
        values = [
            None if (kind, lexeme.upper()) == ("w", "NULL") else lexeme
            for kind, lexeme in tokens
        ]
        for tuple_match in re.compile(_TUPLE_PATTERN).finditer(kinds, match.end(2)):
            cells = values[tuple_match.start() + 1 : tuple_match.end() - 1 : 2]
            tuples.append(
                {
                    "table_name": table_name,
                    "column_names": column_names or None,
                    "cells": cells,
                }
            )
    export_rows = (row for row in tuples if row["table_name"] in EXPORT_NAMES)
    return [
        {"dump_id": dump_id, "tuple_no": n} | row
        for n, row in enumerate(export_rows, start=1)
    ]
