"""Tests for encoding, packing and token files, using full-text tokenization as the reference."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from curbcast.llm import jobs, tokenizing
from curbcast.llm.packing import assemble_sequences, pack_pieces
from curbcast.llm.token_files import TokenFile, read_token_files, write_token_files
from curbcast.llm.tokenizing import Encoder, vocabulary_path
from curbcast.sources.schemas import InputError
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_clean_text,
    table,
    unpack_token_ids,
)
from tests.support import rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
TEXTS = [*EDGE_CASE_TEXTS, *(make_clean_text(n * n, n) for n in range(1, 30))]


def reference_token_ids(path, texts):
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def encode_texts(encoder, texts):
    batches = encoder.encode(pa.table({"text": texts}).to_batches(max_chunksize=500))
    return [
        ids[start:end].tolist()
        for _, (ids, offsets) in batches
        for start, end in pairwise(offsets)
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_BYTES_PER_WORD_LIST", 30_000)
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 300_000)
    # Fuzz with fragments that could merge or split differently at a word boundary.
    spaces = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\x1c",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
        "\u3000",
    ]
    symbols = [
        *".,!?\"#$%&()*:;'<|",
        "'s",
        "'ll",
        "<|endoftext|>",
        "\u0301",
        "\u0338",
        "\x7f",
        "\0",
    ]
    letters = ["a", "The", "s", "É", "é", "Σ", "İ", "日本", "🙂", "7", "42"] * 2
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(spaces + symbols + letters, k=n % 20))
        for n in range(20_000)
    ]
    encoder = Encoder(vocabulary_path(name), 1)
    assert encoder.by_words
    assert encode_texts(encoder, TEXTS + texts) == reference_token_ids(
        vocabulary_path(name), TEXTS + texts
    )


def test_falls_back_to_full_text_when_tokenizer_merges_across_words(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_LEVEL))
    tokenizer.pre_tokenizer.use_regex = False
    tokenizer.save(str(tmp_path / "joining.json"))
    encoder = Encoder(str(tmp_path / "joining.json"), 1)
    assert not encoder.by_words
    assert encode_texts(encoder, TEXTS) == reference_token_ids(
        tmp_path / "joining.json", TEXTS
    )


def test_special_tokens_can_be_encoded_as_plain_text():
    encoder = Encoder(vocabulary_path(BYTE_LEVEL), 1, specials_as_text=True)
    assert 50256 not in encode_texts(encoder, ["<|endoftext|>"])[0]


def test_every_token_is_packed_once_and_only_last_sequence_is_padded(spark):
    records = [*enumerate(TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]
    pieces_df = pack_pieces(table(spark, records), jobs.packing_encoder(), length=64)
    sequences = sorted(rows(assemble_sequences(pieces_df, pad_id=7, length=64)))
    assert [sequence_id for sequence_id, *_ in sequences] == list(range(len(sequences)))
    assert all(n_tokens == 64 for _, n_tokens, *_ in sequences[:-1])

    actual = defaultdict(list)
    expected = defaultdict(list)
    for _, _, ids, sequence_pieces in sequences:
        for piece in sequence_pieces:
            actual[piece["doc_id"]] += unpack_token_ids(ids)[piece["offset"] :][
                : piece["length"]
            ]
    all_ids = reference_token_ids(
        vocabulary_path(BYTE_LEVEL), [text for _, text in records]
    )
    for (doc_id, _), ids in zip(records, all_ids):
        expected[doc_id] += ids
    assert actual == expected


@pytest.mark.parametrize(
    ("n_docs", "ids"), [(0, []), (3, [[1] * 3 + [7] * 5]), (4, [[1] * 4])]
)
def test_power_of_two_length_is_not_padded(spark, n_docs, ids):
    pieces_df = pack_pieces(
        documents(spark, [None] * n_docs), jobs.packing_encoder(), length=8
    )
    assert [
        unpack_token_ids(*row)
        for row in rows(assemble_sequences(pieces_df, 7, 8), "ids")
    ] == ids


def test_packing_groups_documents_by_topic(spark):
    topics = [make_clean_text(30, topic).split() for topic in range(4)]
    texts = [
        " ".join(random.Random(n).choices(topics[n % 4], k=300)) for n in range(200)
    ]
    pieces_df = pack_pieces(documents(spark, texts), jobs.packing_encoder()).filter(
        "start = 0"
    )
    topic_order = [
        doc_id % 4
        for *_, doc_id in sorted(rows(pieces_df, "sequence_id", "offset", "doc_id"))
    ]
    assert sum(prev != curr for prev, curr in pairwise(topic_order)) < 20


@pytest.mark.parametrize(("plane_bits", "end_id"), [(1, 1), (8, 1), (8, 2**31)])
def test_token_files_round_trip_in_id_order(spark, tmp_path, plane_bits, end_id):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    records = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(TEXTS)]
    encoder = Encoder(vocabulary_path(WORD_LEVEL), end_id)
    path = str(tmp_path / "new folder")
    manifest_df = write_token_files(
        table(session, records), path, encoder, plane_bits, 100, 1000
    )
    assert manifest_df.count() > 4

    expected = reference_token_ids(
        vocabulary_path(WORD_LEVEL), [text for _, text in records]
    )
    starts = accumulate(map(len, expected), initial=0)
    actual = sorted(rows(read_token_files(session, path)), key=lambda row: row[1])
    assert [(*row, unpack_token_ids(ids)) for *row, ids in actual] == [
        (doc_id, start, len(ids), [*ids[:-1], end_id])
        for (doc_id, _), start, ids in zip(records, starts, expected)
    ]


def test_corrupt_block_raises_and_other_blocks_remain_readable(spark, tmp_path):
    text = make_clean_text(2000, 1)
    encoder = jobs.packing_encoder()
    write_token_files(documents(spark, [text]), str(tmp_path), encoder, block_ids=500)
    (file,) = tmp_path.glob("*.planes")
    content = bytearray(file.read_bytes())
    content[100] ^= 1
    corrupt_file = TokenFile(pa.BufferReader(content))
    (ids,) = reference_token_ids(vocabulary_path(BYTE_LEVEL), [text])
    assert corrupt_file.read(990, 1510).tolist() == ids[990:1510]
    with pytest.raises(zstandard.ZstdError):
        corrupt_file.read(0, 1)


def test_rejects_uncommitted_reads_and_overwrites(spark, tmp_path):
    empty_df = documents(spark, [])
    path = str(tmp_path / "tokens")
    with pytest.raises(InputError):
        read_token_files(spark, path)
    write_token_files(empty_df, path, jobs.packing_encoder())
    assert rows(read_token_files(spark, path)) == []
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, path, jobs.packing_encoder())


def test_sample_corpus_checksums_match_reference(spark, sample_data, tmp_path):
    def crc32(ids):
        return zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))

    docs = dict(
        sorted(rows(jobs.read_table(spark, sample_data, "documents"), "doc_id", "text"))
    )
    all_ids = reference_token_ids(vocabulary_path(WORD_LEVEL), docs.values())
    sizes = list(map(len, all_ids))
    expected = zip(docs, accumulate(sizes, initial=0), sizes, map(crc32, all_ids))
    assert sorted(
        rows(jobs.token_file_export(spark, sample_data, str(tmp_path)))
    ) == list(expected)
    assert sum(
        file.stat().st_size for file in Path(tmp_path).glob("*.planes")
    ) < 2 * sum(sizes)

    ids_by_doc = dict(
        zip(docs, reference_token_ids(vocabulary_path(BYTE_LEVEL), docs.values()))
    )
    pieces = sorted(
        rows(jobs.packed_pieces(spark, sample_data)), key=lambda piece: piece[-2:]
    )
    global_offset, doc_offsets = 0, defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *position in pieces:
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == crc32(ids_by_doc[doc_id][start : start + length])
        assert (
            tuple(position) == divmod(global_offset, 2048)
            and position[1] + length <= 2048
        )
        global_offset, doc_offsets[doc_id] = global_offset + length, start + length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
