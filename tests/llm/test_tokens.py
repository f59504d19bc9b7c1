import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from subscope.llm import packing, queries, token_files
from subscope.llm.tokens import PieceEncoder

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "word_bpe_49k.json")


def encoded(path, texts, end):
    """Ids of each text, as the tokenizer itself gives them for the whole text."""
    return [x.ids + [end] for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_pieces_encode_like_whole_texts(path):
    texts = ["", "  a b", "a  b   c \n d\n e  ", "don't I'll x's 3.5, x.. ,a", "\x1c a\x1c b!\x1c b", "a  b   c.　 d é.,é", "ΑΣ ΣΑΣ é ́x",
             "<|endoftext|> a<|endoftext|>b", "1.\r\n\r\n2", "日本語 テキスト。"]
    ids, sizes = PieceEncoder(path).encode(pa.array(texts), 7)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == encoded(path, texts, 7)


def check_files(rows, found):
    rows = sorted((r["doc_id"], r["text"] or "") for r in rows)
    start, expected = 0, {}
    for (i, _), ids in zip(rows, encoded(BYTES, [t for _, t in rows], 2)):
        expected[i] = (start, len(ids), crc(ids))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_token_files_round_trip(odd):
    check_files(odd.collect(), token_files.read(token_files.write(odd.repartition(3), BYTES)).collect())


def test_documents_without_ids(keyless):
    files = token_files.read(token_files.write(keyless, BYTES)).collect()
    pieces = packing.pack(keyless, WORDS).collect()
    assert {r["doc_id"] for r in files + pieces} == {None}
    texts = [r["text"] or "" for r in keyless.collect()]
    assert sorted(r["ids_crc32"] for r in files) == sorted(map(crc, encoded(BYTES, texts, 2)))
    assert sum(r["length"] for r in pieces) == sum(map(len, encoded(WORDS, texts, 1)))


def test_no_token_files(none):
    assert token_files.read(token_files.write(none, BYTES)).collect() == []


def test_token_files_of_whole_table(spark, sf001):
    check_files(spark.read.parquet(f"{sf001}/documents.parquet").collect(), queries.token_ids(spark, sf001).collect())


def check_packing(rows, found, padding):
    texts = {r["doc_id"]: r["text"] or "" for r in rows}
    ids = dict(zip(texts, encoded(WORDS, list(texts.values()), 1)))
    covered, sequences = {i: 0 for i in ids}, {}
    for r in sorted(found, key=lambda r: (r["doc_id"], r["start"])):
        assert covered[r["doc_id"]] == r["start"] and r["doc_tokens"] == len(ids[r["doc_id"]])
        covered[r["doc_id"]] += r["length"]
        assert r["ids_crc32"] == crc(ids[r["doc_id"]][r["start"] : covered[r["doc_id"]]])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert covered == {i: len(x) for i, x in ids.items()}
    total = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end and length > 0
            end += length
        assert end <= 2048
        total += 0 if end & (end - 1) == 0 else 2048 - end
    assert total <= padding * sum(map(len, ids.values()))


def test_packing(odd):
    check_packing(odd.collect(), packing.pack(odd, WORDS).collect(), 0.05)


def test_nothing_to_pack(none):
    assert packing.pack(none, WORDS).collect() == []


def test_packing_of_whole_table(spark, sf001):
    check_packing(spark.read.parquet(f"{sf001}/documents.parquet").collect(), queries.packed_documents(spark, sf001).collect(), 0.01)


def test_cuts_cost_least():
    draw = np.random.default_rng(3)
    for _ in range(50):
        ends = np.cumsum(draw.integers(1, 9, 12))
        penalties = draw.integers(0, 6, 12)
        costs = {0: 0}
        for k, end in enumerate(ends.tolist()):
            costs[end] = min(c + 10 - (end - p) + int(penalties[k]) for p, c in costs.items() if end - p <= 10)
        cuts = packing.best_cuts(ends, penalties, 10)
        spent = sum(10 - (b - a) + int(penalties[ends.tolist().index(b)]) for a, b in zip([0, *cuts], cuts))
        assert spent == costs[int(ends[-1])]
