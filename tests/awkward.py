"""Small tables of edge-case rows. All data, including the malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta, timezone

from tests.support import write_table

START = datetime(2025, 1, 6, 22, tzinfo=timezone.utc)

WORDS = [
    "cat",
    "Cat",
    "cat,",
    "dog",
    "the",
    "The",
    "null",
    "007",
    '"q"',
    "a\\b",
    "é",
    "é",
    "🚀",
    "ｖ",
    "--",
    "x\vy",
]

RATING_LINES = [
    "1,10,5",
    "1,20,3",
    "2,10,4",
    "2,20,1",
    "2,30,2.5",
    "2,30,4.5",
    "3,30,4",
    "3,40,2",
    "4,50,5",
    "01,007,.5",
    "01,+10,5.",
    ",10,-1",
    ",20,0",
    "a\tb, 10 , 4.0e0 ,extra,",
    "a\tb,-9223372036854775808,1",
    None,
    "",
    "1,10",
    "1;10;5",
    "user,item,rating",
    "1,,5",
    "1,1.0,5",
    "1,1e1,5",
    "1,9223372036854775808,5",
    "1,１０,5",
    "1,10 ,5",
    "1,\t10,5",
    "1,10,",
    "1,10,NaN",
    "1,10,1e999",
    "1,10,5d",
    "1,10,0x1p1",
    "1,10,.",
]

TWEET_LINES = [
    '"1","0","t","","u","say ""hi"", ok"',
    "1,0,t,,u,plain text",
    '1,0,t,,u," "',
    '1,0,t,,u,back\\slash,"extra"',
    '1,0,t,,u,""""',
    '1,0,"a,b",,u,x y',
    "1,0,t,,u," + '"' + 'x""' * 20_000 + '"',
    None,
    "",
    "1,0,t,,u",
    '1,0,"t,,u,x"',
    "1,0,t,,u,",
    '1,0,t,,u,""',
    '1,0,t,,u,"cut',
    '1,0,t,,u,a"b',
    '1,0,t,,u,"a"b',
    '1,0,t,,u,ok,bad"',
    '"',
]

PAGES = [
    '<a href="http://h/a.csv.gz">a</a> <a href="/about">x</a> <a href="https://h/d/b.csv.gz">b</a>',
    '<a href="https://h/d_b.csv.gz"> <!-- href="../c.csv.gz" --> <a href="http://h/a.csv.gz" href="http://h/a.csv.gz"',
    '<a href=\'http://h/single.csv.gz\'> <a HREF="http://h/upper.csv.gz"> <a href="http://h/v.csv.gz?v=2">',
    '<a href="http://h/wrapped\n.csv.gz"> <a href="open href="http://h/ü 1.csv.gz"> <a href="">',
    'href="http://h/xcsv.gz" href=".csv.gz" data-href="ftp://h/f.csv.gz" href="http://h/cut.csv.gz',
    "",
    None,
]


def write_edge_case_tables(output_dir) -> None:
    rng = random.Random(7)

    def random_text(words, max_words=9):
        tokens = [
            rng.choice(words) + rng.choice("     \t\r\f\n\xa0")
            for _ in range(rng.randint(1, max_words))
        ]
        return rng.choice(["", "", " "]) + "".join(tokens)

    def random_timestamp():
        return rng.choice(
            [None, *(START + timedelta(hours=hour) for hour in (0, 1, 2, 3, 400))]
        )

    def random_vector(dims, centre=0):
        return [centre + rng.randint(-8, 8) / 8 for _ in range(dims)]

    texts = [None, "", " \t", *(random_text(WORDS) for _ in range(60))]
    corpora = ["novels", "novels", "letters", "letters", "news", "007", "a/b c", ""]
    lines = [(rng.choice(corpora), rng.randint(1, 3), line) for line in texts]
    write_table(output_dir, "corpus_lines", _with_row_ids(lines))
    documents = [
        (line, rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]))
        for line in texts
    ]
    write_table(output_dir, "documents", _with_row_ids(documents))
    stopwords = [("common", line) for line in ("the", " the\tDog ", "unused", "", None)]
    stopwords += [("tweets", line) for line in ("THE", "dog ", "null 007", "É", None)]
    write_table(output_dir, "stopword_lines", _with_row_ids(stopwords))

    users = ["1", "01", "1 ", "a", "A", "", "🚀", "ｖ", *(f"u{i}" for i in range(14))]
    item_ids = [1, 1, 1, 1, 2, 2, 3, 3, 4, 4, -5, 2**40, *range(6, 16)]
    pairs = [(rng.choice(users), rng.choice(item_ids)) for _ in range(190)]
    pairs += [("guest", rng.choice([*item_ids, *range(16, 28)])) for _ in range(100)]
    chain_items = rng.sample(range(100, 112), 12)
    pairs += [(f"link{i}", item) for i in range(11) for item in chain_items[i : i + 2]]
    pairs += [("loner", 999), (None, 1), ("a", None)]
    rating_values = [None, -1.0, 0.0, 0.5, 1.0, 1.0, 2.5, 4.0, 4.0, 5.0, 5.0, 5.0]
    ratings = [
        (user, item, rng.choice(rating_values), random_timestamp(), rng.randint(1, 3))
        for user, item in pairs
    ]
    write_table(output_dir, "ratings", ratings + ratings[:10])
    write_table(
        output_dir,
        "target_users",
        [(user,) for user in ("1", "1", "", "guest", "link3", "loner", "new", None)],
    )
    write_table(
        output_dir,
        "lineitem",
        [(rng.choice([1, 1, 2, 3, 4, 5]), item) for _, item in pairs[150:]],
    )
    write_table(
        output_dir, "rating_lines", _with_row_ids((line,) for line in RATING_LINES)
    )
    write_table(
        output_dir, "tweet_lines", _with_row_ids((line,) for line in TWEET_LINES)
    )

    tweet_words = [*WORDS, "", "#a", "#B", "#b", "x#c_1!", "#ж#d", "#", "#e"]
    tweet_texts = [
        None,
        "",
        "  ",
        "the THE",
        random_text(tweet_words, 400),
        *(random_text(tweet_words) for _ in range(70)),
    ]
    tweets = _with_row_ids(
        (0, random_timestamp(), None, rng.choice([None, "hot", "hot", *users]), text)
        for text in tweet_texts
    )
    write_table(output_dir, "tweets", tweets + tweets[:12])
    shared_vector = random_vector(16)
    lexicon = [
        ("cat", shared_vector),
        ("Cat", shared_vector),
        ("cat,", [2 * x for x in shared_vector]),
        ("null", [0.0] * 16),
    ]
    write_table(
        output_dir,
        "lexicon",
        lexicon
        + [(word, random_vector(16)) for word in ("dog", "007", "🚀", "ｖ", "#a", "x")],
    )

    centres = [
        (5, [0.5] * 16),
        (2, [-0.5] * 16),
        (7, random_vector(16)),
        (3, random_vector(16)),
        (9, [40.0] * 16),
        (4, [-99.0] * 16),
    ]
    write_table(output_dir, "given_centres", centres)
    for table, dims in (("doc_vectors", 16), ("embeddings", 64)):
        invalid_vectors = [None, [], [1.0], [1.0] * (dims + 1)]
        invalid_vectors += [
            [1.0] * (dims - 1) + [invalid_value]
            for invalid_value in (None, float("nan"), float("-inf"))
        ]
        vectors = [*invalid_vectors, [0.0] * dims, [0.0] * dims, [30.0] * dims]
        vectors += [random_vector(dims, rng.choice([-0.5, 0, 0.5])) for _ in range(40)]
        if table == "doc_vectors":
            write_table(
                output_dir,
                table,
                _with_row_ids((rng.choice([1, 2, 5]), vector) for vector in vectors),
            )
        else:
            write_table(
                output_dir,
                table,
                _with_row_ids(
                    (vector, rng.choice([None, 0, 0, 1, 2, 3, 8])) for vector in vectors
                ),
            )

    write_table(
        output_dir, "pages", _with_row_ids(("http://h/", html) for html in PAGES)
    )
    urls = [f"http://h/{name}/" for name in "aaaabcdefgh"]
    crawled_pages = [
        (
            rng.choice(urls),
            START + timedelta(hours=rng.randint(0, 2)),
            rng.randint(1, 3),
            html,
        )
        for html in PAGES * 3
    ]
    write_table(
        output_dir,
        "crawled_pages",
        _with_row_ids(
            [*crawled_pages, ("http://n/", START, 3, 'href="http://n/new.csv.gz"')]
        ),
    )


def _with_row_ids(rows) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]
