"""Tests for tokenization, line parsing and URL resolution against hand-computed values."""

from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col, lit

from cotally.functions import text, urls
from cotally.operators.records import parse_rating_lines, parse_tweet_lines
from cotally.plans.links import resolved_download_links
from tests.awkward import START
from tests.support import collect_sorted_rows, write_table


def apply(spark, column_fn, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_words_splits_on_five_whitespace_characters_only(spark):
    expected = {
        " a\tB.\r\nc\f": ["a", "B.", "c"],
        "a\vb a\xa0b": ["a\vb", "a\xa0b"],
        "": [],
        None: None,
    }
    assert apply(spark, text.words, expected) == expected


def test_folded_words_lowercases_and_strips_only_surrounding_punctuation(spark):
    expected = {
        '"Don\'t!" -- (É) a': ["don't", "é", "a"],
        "$1,000.00_ «x»": ["1,000.00", "«x»"],
    }
    assert apply(spark, text.folded_words, expected) == expected


def test_tokens_match_spark_ml_tokenizer(spark):
    texts = [
        "The Cat, THE dog",
        " A  b  ",
        "",
        "  ",
        "a\vb\r\nc\t",
        "a\xa0b　",
        "x  ",
        "Ж\n",
    ]
    df = spark.createDataFrame([(value,) for value in texts], "value string")
    expected = dict(
        Tokenizer(inputCol="value", outputCol="tokens").transform(df).collect()
    )
    assert apply(spark, text.tokens, texts) == expected


def test_hashtags_match_anywhere_and_are_deduplicated(spark):
    expected = {"#A x#a_1! #a ##Ж#b # #-": ["#a", "#a_1", "#ж", "#b"]}
    assert apply(spark, text.hashtags, expected) == expected


def test_parse_rating_lines_returns_values_or_first_error(spark):
    expected = {
        "01, +007 ,.5,extra": ("01", 7, 0.5, None),
        ",-1,5.": ("", -1, 5.0, None),
        None: (None, None, None, "short"),
        "1,10": (None, None, None, "short"),
        "user,item,rating": (None, None, None, "bad_item"),
        "1,9223372036854775808,5": (None, None, None, "bad_item"),
        "1,10,": (None, None, None, "bad_rating"),
        "1,10,1e999": (None, None, None, "bad_rating"),
    }
    parsed_df = parse_rating_lines(
        spark.createDataFrame([(line,) for line in expected], "line string")
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_parse_tweet_lines_returns_text_or_first_error(spark):
    # Synthetic CSV lines, some intentionally malformed.
    expected = {
        '"0","2","d,e","q","u","say ""hi"", ok\\"': ('say "hi", ok\\', None),
        ",,,,, ,more": (" ", None),
        ',,,,,ok,"cut': (None, "bad_quotes"),
        'a"b': (None, "bad_quotes"),
        ',,"a,b",,c': (None, "short"),
        ',,,,,""': (None, "no_text"),
    }
    parsed_df = parse_tweet_lines(
        spark.createDataFrame([(line,) for line in expected], "line string")
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_extract_hrefs_matches_suffix_literally(spark):
    html = 'href="a.c++" href="axc++" href="b.c++"'
    assert apply(spark, lambda page: urls.extract_hrefs(page, ".c++"), [html]) == {
        html: ["a.c++", "b.c++"]
    }


def test_flat_file_name_drops_first_six_characters_regardless_of_scheme(spark):
    expected = {
        "http://h/a.csv.gz": "_h_a.csv.gz",
        "https://h/d/b.csv.gz": "__h_d_b.csv.gz",
    }
    assert apply(spark, urls.flat_file_name, expected) == expected


def test_resolve_url_matches_rfc_3986_examples(spark):
    expected = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "g?y#s": "http://a/b/c/g?y#s",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../../": "http://a/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "/../g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/../x": "http://a/b/c/g#s/../x",
        "x//../ü y": "http://a/b/c/x/ü y",
        "ftp://h/../f": "ftp://h/../f",
    }
    assert (
        apply(
            spark,
            lambda href: urls.resolve_url(lit("http://a/b/c/d;p?q"), href),
            expected,
        )
        == expected
    )


def test_download_links_use_latest_successful_fetch(spark, tmp_path):
    later = START.replace(day=9)
    fetches = [
        (1, "https://h", START, 1, 'href="old.csv.gz"'),
        (
            2,
            "https://h",
            START,
            1,
            'href="a.csv.gz" href="a.csv.gz" href="//cdn/x/../b.csv.gz"',
        ),
        (3, "https://h", later, 1, None),
    ]
    write_table(tmp_path, "crawled_pages", fetches)
    assert collect_sorted_rows(resolved_download_links(spark, str(tmp_path))) == [
        ("https://h", "//cdn/x/../b.csv.gz", "https://cdn/b.csv.gz"),
        ("https://h", "a.csv.gz", "https://h/a.csv.gz"),
    ]
