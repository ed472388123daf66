"""Synthetic text samples and generators for tests."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "nul\x00byte and  no-break   spaces\u0085\n\n  end  ",
    "Émile İstanbul STRASSE ß 한국어 日本語 😀👍🏽 𝒜𝒷",
    "it's they'll 'tis ''s <|endoftext|> 12345 1,5½",
    "\x1c\x1d \x1e x\x1f  y",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a space-separated string of random synthetic words."""
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"e{rng.randrange(30)}"] * rng.randrange(
            2
        )
    return " ".join(words)
