import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece

from cotally.llm import plans
from cotally.llm.piece_model import parse_piece_model
from cotally.llm.pieces import decode, encode
from tests.llm.support import documents, get_executed_plan, with_conflicting_columns
from tests.support import data_dir, create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def content():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return sentencepiece.SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def model(content):
    return parse_piece_model(content)


def test_encode_matches_sentencepiece_on_edge_cases_and_random_text(
    spark, model, library
):
    rng = random.Random(7)
    texts = [
        None,
        "",
        "twice",
        "twice",
        "▁a▁▁b",
        "<s></s><unk><0x41>",
        "\0\r\r\n\t\ufffd",
        "😀𓀀 漢字𠀀 e\u0301",
    ]
    texts += ["ab" * 50_000]
    texts += [
        f"{prefix}{' ' * count}{suffix}"
        for count in range(40)
        for prefix in ("", "a", "\n")
        for suffix in ("", "the")
    ]
    texts += [character * count for character in "=-.aé*" for count in range(1, 40)]
    texts += [
        "".join(library.id_to_piece(rng.choices(range(259, 32_000), k=12)))
        for _ in range(2_000)
    ]
    texts += ["".join(rng.choices("aeinst  -=\nñ𓀀", k=60)) for _ in range(1_000)]

    docs = with_conflicting_columns(documents(spark, texts), "ids").coalesce(2)
    decoded = decode(encode(docs, model), model)
    result = decoded.toArrow().sort_by("doc_id")
    expected = library.encode(
        [text or "" for text in texts], add_bos=True, add_eos=True
    )
    assert result["ids"].to_pylist() == expected
    assert result["text"].to_pylist() == library.decode(expected)
    assert set(result["a.b"].to_pylist()) == {
        "a.b"
    } and "Exchange" not in get_executed_plan(decoded)


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, model, library):
    rng = random.Random(8)
    token_ids = [
        0,
        1,
        2,
        259,
        264,
        28705,
        *(3 + byte for byte in " aé▁😀".encode()),
        3 + 0xFF,
    ]
    sequences = [rng.choices(token_ids, k=rng.randint(1, 8)) for _ in range(3_000)]
    df = create_df(
        spark, [(ids,) for ids in [*sequences, None, [], [None, 264]]], "ids array<int>"
    ).coalesce(1)
    assert decode(df, model).toArrow()["text"].to_pylist() == [
        *library.decode(sequences),
        "",
        "",
        "a",
    ]


def test_empty_input_returns_no_token_ids(spark, model):
    assert encode(documents(spark, []), model).count() == 0
    assert collect_sorted_rows(
        encode(documents(spark, [None, ""]).coalesce(1), model, begin_and_end=False)
    ) == [(0, []), (1, [])]


def test_rejects_non_bpe_model(content):
    unigram_type_override = b"\x12\x02\x18\x01"
    with pytest.raises(ValueError, match="merge type"):
        parse_piece_model(content + unigram_type_override)


def test_piece_digests_matches_sentencepiece(spark, library):
    sf_dir, expected = data_dir("sf0.001"), []
    for row in pq.read_table(f"{sf_dir}/documents.parquet").to_pylist():
        ids = library.encode(row["text"], add_bos=True, add_eos=True)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), library.decode(ids).encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(plans.piece_digests(spark, sf_dir)) == sorted(expected)
