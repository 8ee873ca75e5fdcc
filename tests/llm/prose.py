"""Builders for test documents. All text in these tests is synthetic."""

import random
import re

from playa.llm.texts import WORD

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "ka ki ko ta ti to na ni sa si ma mi ra ru".split(),
    "south": "bel dor gan ves lum pre sto vil che que ón ía".split(),
    "east": "жа ло ми ну ре ст ов ка ды пе".split(),
}


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, count: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()
