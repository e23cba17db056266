"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12345 !!! ---",
    "a\xa0b\u2003c\x1cd\x85e \x00 nul",
    "İstanbul ẞ Ǆ 😀😀 漢字 é " * 12,
    "same line\n\nsame line\r\nsame line\n \n \n",
    "echo " * 400,
    "x" * 3000,
]

# Column and variable names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "at bucket component copies doc edits hit item kept lines measured plan score size spans start "
    "state tokens tree value"
).split()


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstuü"
) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    return "".join(
        word + (".\n" if n % 20 == 19 else " ") for n, word in enumerate(words)
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def tangled_texts() -> list[str | None]:
    """Generate repeated edge cases, exact and near duplicates, a shared passage and a long text."""
    base = generate_text(1, 150)
    passage = generate_text(2, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        base,
        base.upper(),
        f"{passage} {passage}",
    ]
    texts += [replace_random_words(base, seed, seed % 7) for seed in range(40)]
    texts += [
        f"{generate_text(100 + n, n)} {passage}\t{generate_text(200 + n, 60 - n)}"
        for n in range(60)
    ]
    texts += [f"{generate_text(3, 140_000)} {base} {generate_text(3, 500)}"]
    random.Random(0).shuffle(texts)
    return texts


def corpus(spark, texts, ids=None):
    """Build a three-partition corpus with conflicting column names. IDs start at 0 by default."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    extra_columns = (f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    return (
        make_df(spark, rows, "doc_id long, text string")
        .selectExpr("*", *extra_columns)
        .repartition(3)
    )


def load_documents(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").sort_by("doc_id").to_pylist()
