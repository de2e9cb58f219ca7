"""Synthetic documents, benchmark items, URLs and chat turns for the tests."""

import random

SCHEMAS = {
    "documents": "doc_id LONG, text STRING, lang STRING, source STRING",
    "benchmark": "item_id LONG, text STRING",
    "pages": "page_id LONG, url STRING",
    "conversations": "conv_id LONG, turn LONG, role STRING, text STRING",
}
# The operators' internal column names, used to test for name collisions.
CLASHING_NAMES = (
    "key row words lines hash count score fingerprint root group position col pos ids token host "
    "path rule kept block training level message item minima template place lot found"
).split()

SYLLABLES = {
    "north": "ka ri tor ven ul ske bry hof nim dag".split(),
    "south": "lé mo za pia ou ñe fi que bel tu".split(),
    "east": "жа ло ми ну ря ст во ке ды пь".split(),
}


def generate_prose(seed: int, n_words: int, language: str = "north") -> str:
    """Generate sentences of synthetic words, with about twenty words per line."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 17 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, empty and very long texts, ties and duplicates."""
    benchmark_text = generate_prose(900, 30)
    long_text = generate_prose(901, 60_000)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "a a a a a a a",
        "12345 !?# <|endoftext|> don't \x00 \x1c\x85\xa0 end  ",
        "İSTANBUL ÉCOLE ΟΔΟΣ K é \U0001f600\U0001f600 漢字かな",
        "x" * 30_000 + " " + "ab" * 5_000,
        "same line\n\nsame line\r\nsame line\n \n \n" * 30,
        "MIT License, mit-license; MIT License apache license GENERAL public\nlicense mit",
        long_text,
        f"{long_text} {benchmark_text.upper()} {generate_prose(902, 100)}",
        benchmark_text,
        *[generate_prose(903, 400)] * 30,
        *[generate_prose(903, 400) + f" ending {index}" for index in range(10)],
    ]
    documents = [(doc_id, text, "north", "odd") for doc_id, text in enumerate(texts)]
    languages = [*SYLLABLES] * 25
    documents += [
        (100 + n, generate_prose(n, 120, lang), lang, "clean")
        for n, lang in enumerate(languages)
    ]
    documents += [
        (-5, generate_prose(904, 90), None, None),
        (2**40, generate_prose(905, 90, "south"), None, "odd"),
    ]
    documents += [
        (None, generate_prose(906, 80), "north", "odd"),
        (None, None, None, None),
    ]
    documents += [
        documents[13],
        documents[60],
        (107, generate_prose(907, 70), "north", "clean"),
    ]

    hosts = [
        "example.com",
        "WWW.Example.COM",
        "a.www.example.com",
        "notexample.com",
        "com",
    ]
    hosts += [
        "example.com:80",
        "casino.example.org",
        "occasinos.org",
        "net",
        "x.net",
        "É.NET",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/1",
        "/es/1?to=http://x.com/",
        "?/fr/",
        "/fr/#a",
        "/a.exe",
    ]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    urls += [
        None,
        "",
        "example.com/en/",
        "://net/fr/\n",
        "http://x.net/es/" + "long/" * 20_000,
    ]
    pages = [*enumerate(urls), (3, urls[3]), (3, urls[0]), (None, urls[3])]

    turns = [
        (1, n, "user" if n % 2 else "assistant", generate_prose(n, 12))
        for n in range(60)
    ]
    turns += [
        turns[0],
        (2, 0, None, None),
        (2, None, "user", ""),
        (None, 0, "user", long_text),
    ]
    benchmark_items = [
        (1, benchmark_text),
        (1, benchmark_text),
        (2, None),
        (3, ""),
        (4, "two words"),
        (None, generate_prose(100, 60)),
    ]
    return {
        "documents": documents,
        "benchmark": benchmark_items,
        "pages": pages,
        "conversations": turns,
    }
