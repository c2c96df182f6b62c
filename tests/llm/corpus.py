"""Small test corpora. All texts, languages and addresses are synthetic."""

import random
import re

from tests.helpers import table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "north": "ka ko ku rik tor skal vik ulf ström björ hald".split(),
    "south": "la li lu mia bel sol ama ina elo cia ñe".split(),
    "east": "жи да но ра ве ст ко ли мы пр ят".split(),
}

# Edge-case texts that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "123 456 !!!",
    "one two three four",
    "no\u00a0break \u2003 wide\u3000space\u0085 next\u2028 line",
    "e\u0301 İstanbul ΟΔΟΣ. 😀😀 中文没有空格 \x00\x01 \x02 \uffff",
    "it's  we'll ,, a.b,c <|endoftext|> x<|startoftext|>.\n\n  \n end ",
    "a" * 5000,
    "again and " * 400,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_prose(seed: object, n_words: int, language: str = "north") -> str:
    """Generate deterministic sentences of synthetic words in the given language."""
    rng = random.Random(f"{seed} {language}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text, lang, source) tuples. Omitted trailing values are null."""
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_clashing_columns(df, *names: str):
    """Add map-typed columns to test for name collisions, using ``names`` and some internal helper column names."""
    extra_columns = (*names, "_row", "_salt", "count", "col", "with.dot", "document")
    return df.selectExpr("*", *(f"map('own', 1) AS `{name}`" for name in extra_columns))
