"""Tests for the byte-level BPE tokenizer: parity with tiktoken and encode/decode round trips."""

from pyspark.sql.functions import col, lit

from hearthlake.llm import queries
from hearthlake.llm.byte_bpe import ByteBpe
from tests.llm import brute_force
from tests.llm.support import generate_text
from tests.support import get_executed_plan, collect_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  they'LL \n\n\t x\r\n   ",
    "<|endoftext|> <unk> <s> ▁ĀĠ",
    "\x00\x1c\x85\u00a0\u2028\ufeff 12³½",
    "漢字とかな 🏠👩\u200d👩\u200d👧 e\u0301 Привет",
    "a\u0558's \U00011de01 \U0010ffff",
    "a" * 3000 + " " * 1000 + "!?" * 500,
]


def round_trip(documents, ranks):
    tokenizer = ByteBpe(ranks)
    encoded_df = documents.select("doc_id", tokenizer.encode().alias("token_ids"))
    return [
        row[1:]
        for row in sorted(collect_tuples(encoded_df.select("*", tokenizer.decode())))
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(frame, ranks, rng):
    random_texts = [
        "".join(chr(rng.randrange(limit)) for _ in range(300))
        for limit in (0x80, 0x800, 0xD800) * 20
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(rng, 150_000),
    ]
    encode = brute_force.build_bpe_encoder(ranks)
    assert round_trip(frame(enumerate(texts)), ranks) == [
        (encode(text or ""), (text or "").encode()) for text in texts
    ]
    assert round_trip(frame([]), ranks) == []


def test_merges_by_rank_then_leftmost_unless_piece_is_in_vocabulary(frame):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
        b"xyz": 259,
    }
    actual = round_trip(frame(enumerate(["abc", "aaa", "xyz", "xyzx"])), ranks)
    assert [token_ids for token_ids, _ in actual] == [
        [97, 256],
        [258, 97],
        [259],
        [120, 121, 122, 120],
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark, ranks):
    # Synthetic text containing an invalid UTF-8 byte.
    documents = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert round_trip(documents, ranks)[0][1] == "a\ufffdb".encode()


def test_decode_propagates_nulls(frame, ranks):
    token_ids_df = frame(
        enumerate([None, [None], [], [ranks[b"a"]]]),
        "doc_id long, token_ids array<int>",
    )
    decoded = sorted(
        collect_tuples(token_ids_df.select("doc_id", ByteBpe(ranks).decode()))
    )
    assert [content for _, content in decoded] == [None, None, b"", b"a"]


def test_corpus_is_encoded_once_and_matches_tiktoken(
    spark, data_dir, corpus_texts, ranks
):
    encode = brute_force.build_bpe_encoder(ranks)
    digests_df = queries.byte_bpe_round_trip(spark, data_dir)
    expected = [
        (
            doc_id,
            len(token_ids := encode(text)),
            brute_force.sha256(",".join(map(str, token_ids))),
            brute_force.sha256(text),
        )
        for doc_id, text in corpus_texts.items()
    ]
    assert sorted(collect_tuples(digests_df)) == sorted(expected)
    assert get_executed_plan(digests_df).count("tokenize(") == 1
