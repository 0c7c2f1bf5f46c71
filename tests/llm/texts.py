"""Synthetic text generators for tests."""

import random
import re
import string

_SYLLABLES = "ka lo mi nu re sa té vo zi ße an el or us in ñe".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES[:8]]
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, _ZIPF_WEIGHTS, k=words))


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, blank, short, Unicode and very long texts, a duplicate row, a duplicate ID and null IDs."""
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "One",
        "one",
        "ÉCOLE école é ́x İ ΣΑΣ 日本語のテキスト 🍜 it's ~ a~b <|endoftext|>\x00nul\x1f\x85end",
        "x" * 5000,
        "again " * 900,
        generate_text("long", 60_000),
    ]
    duplicate_row = (first_id + 50, generate_text("repeated", 40))
    id_edge_cases = [
        duplicate_row,
        duplicate_row,
        (first_id + 50, generate_text("same id", 30)),
        (None, generate_text("no id", 30)),
        (None, None),
    ]
    return [
        *enumerate(texts, first_id),
        *id_edge_cases,
        (-first_id, generate_text("negative id", 20)),
    ]
