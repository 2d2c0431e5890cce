import random

ODD_TEXTS = (None, "", "   \n\t ", "one two", "x" * 5000, "a b c d e\n" * 400)


def prose(seed: int, words: int) -> str:
    """Random words invented for the tests, with a sentence end now and then."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) + ("." if rng.random() < 0.1 else "") for _ in range(words)
    )
