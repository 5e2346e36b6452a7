"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, size string"

LINE = "one two three four five six seven eight nine ten eleven twelve"
LONG = " ".join(f"w{i}" for i in range(3000))
TEXTS: list[tuple[int | None, str | None]] = [
    (1, LINE), (2, LINE), (2, LINE), (3, None), (4, ""), (5, " \t\n\x0b\x0c\r"), (6, LONG), (7, LONG + " tail"),
    (8, "naïve café \u00a0 été 日本語 テスト 🙂 e\u0301"), (9, "a a a a a a a a"), (10, f"{LINE}\n{LINE}\n{LINE}"),
    (None, LINE), (None, None), (11, "</s> <|endoftext|> #*$ \x00 \x1c x"), (12, "Ab" * 700),
]


def rows() -> list[tuple]:
    """Rows with NULLs in every column, repeats, empty and long texts, and columns that clash with results."""
    sources = ["a", "b", None]
    return [(i, t, None, sources[k % 3], None, "clash", None) for k, (i, t) in enumerate(TEXTS)]
