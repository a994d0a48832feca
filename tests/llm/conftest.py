"""Small tables of made-up texts, with the odd rows that every operator has to handle."""

import random

import pytest

CLASHING = ("row_no", "id", "key", "words", "size", "taken", "part", "kept", "__row")


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("river stone lamp Über green walks seven quiet maps été hold №5".split()) + str(rng.randrange(40)) for _ in range(n))


def _texts() -> list[str | None]:
    rng = random.Random(7)
    base = _prose(rng, 120)
    words = base.split(" ")
    near = [" ".join(words[:k] + ["changed"] + words[k + 1 :]) for k in (3, 50, 119)]
    chain = [" ".join(words[12 * k :] + _prose(random.Random(k), 12 * k).split(" ")) for k in (1, 2, 3)]
    shared = _prose(rng, 46)
    return [
        None, "", " \t\n ", "one", "One", "a b c d", "a b c d", base, base, base.upper(), *near, *chain,
        *(f"{shared} {_prose(rng, 14)}" for _ in range(40)),
        *(_prose(rng, rng.randrange(5, 90)) for _ in range(40)),
        _prose(rng, 20_000), "x" * 100_000, "same line here\n" * 40, "#$ <> | " * 60,
        "Under the MIT License, and under the mit-license. Apache License version 2; CC BY-NC cc by nc",
        "mit license under the", "caf\u00e9\u00a0\u2028\x85 \x1c\x1fend \U0001f600 <|endoftext|> </s>",
    ]


@pytest.fixture(scope="session")
def documents() -> list[dict]:
    """Rows of the documents table; the last two repeat earlier ones."""
    sources = ["web", "web", "web", "books", None, "Zeitung", ""]
    rows = [{"doc_id": 3 * i + 1, "text": t, "source": sources[i % 7]} for i, t in enumerate(_texts())]
    return rows


@pytest.fixture(scope="session")
def save(spark, tmp_path_factory):
    """Write documents, with columns whose names operators might use themselves, and return their folder."""

    def run(rows: list[dict], **tables) -> str:
        root = tmp_path_factory.mktemp("tables")
        schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
        full = [(r["doc_id"], r["text"], r["source"], *CLASHING) for r in rows]
        spark.createDataFrame(full, schema).repartition(3).write.parquet(f"{root}/documents.parquet")
        for name, table in tables.items():
            table.write.parquet(f"{root}/{name}.parquet")
        return str(root)

    return run


@pytest.fixture(scope="session")
def root(documents, save):
    return save(documents)


@pytest.fixture(scope="session")
def no_rows(save):
    return save([])


@pytest.fixture(scope="session")
def repeated(documents, save):
    """Rows that repeat, some without a doc_id."""
    return save([*documents[:12], *documents[:12], *({**r, "doc_id": None} for r in documents[:12])])
