"""Encoding, counting and packing against the tokenizers library."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpus import by_id, frame, odd_texts
from tokenizers import Tokenizer

from carewatch.llm import bpe, packing, token_counts


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_library_on_random_texts(library, tokenizer_file):
    draw = random.Random(1)
    signs = "aAbsS'tTreElLdm  \n!?.,é́ÉσΣ12½日👍<|>_"
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 40))) for _ in range(3000)]
    encoder = bpe.PairIndexEncoder(bpe.read_definition(tokenizer_file))
    found = [e.ids[a:b].tolist() for e in encoder.encode_texts([texts[:1000], texts[1000:]])
             for a, b in zip(e.offsets[:-1], e.offsets[1:], strict=True)]
    assert found == [ids_of(library, t) for t in texts]


def test_unsupported_tokenizer_is_refused(tokenizer_file):
    other = os.path.join(os.path.dirname(tokenizer_file), "byte_bpe_50k.json")
    with pytest.raises(ValueError):
        bpe.PairIndexEncoder(bpe.read_definition(other))


def test_encode_and_decode(spark, library, tokenizer_file):
    encoded = bpe.encode(frame(spark), tokenizer_file)
    found = by_id(encoded.collect())
    assert [(r.doc_id, list(r.ids)) for r in found] == by_id([(i, ids_of(library, t)) for i, t in odd_texts()])
    decoded = {(r.doc_id, r.text) for r in bpe.decode(encoded, tokenizer_file).collect()}
    assert decoded == {(i, library.decode(ids_of(library, t), skip_special_tokens=False)) for i, t in odd_texts()}


def test_counts_and_cache(spark, library, tokenizer_file, tmp_path):
    cache = str(tmp_path / "cache")
    expected = by_id([(i, len((t or "").encode()), len(ids_of(library, t)), len(ids_of(library, t)) > 2048) for i, t in odd_texts()])
    assert by_id(map(tuple, token_counts.token_counts(frame(spark), tokenizer_file, cache).collect())) == expected
    folder = next((tmp_path / "cache").iterdir())
    stored = spark.read.parquet(str(folder)).select("digest").distinct().count()
    # Texts that differ only in what this tokenizer drops share one count.
    assert stored < len({t for _, t in odd_texts()})
    more = [*odd_texts(), (20, "ONE"), (21, "not seen before")]
    found = {r.doc_id: r.n_tokens for r in token_counts.token_counts(frame(spark, more), tokenizer_file, cache).collect()}
    assert found[20] == 1 and found[21] == 3
    assert spark.read.parquet(str(folder)).select("digest").distinct().count() == stored + 1


def test_few_new_texts_move_no_text(spark, tmp_path):
    path = str(tmp_path / "texts")
    frame(spark).select("doc_id", "text").write.parquet(path)
    texts, ids = spark.read.parquet(path), spark.createDataFrame([(4,), (None,)], "doc_id long")
    few, many = (token_counts.texts_of(texts, ids, of_all) for of_all in (20, 10))
    expected = by_id([(i, t) for i, t in odd_texts() if i in (4, None)])
    assert by_id(map(tuple, few.collect())) == by_id(map(tuple, many.collect())) == expected
    plan = lambda found: found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan(few) and "hashpartitioning" in plan(many)


@pytest.mark.parametrize("file", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_of_other_tokenizers(spark, tokenizer_file, tmp_path, file):
    path = os.path.join(os.path.dirname(tokenizer_file), file)
    texts = ["Hello  World", "hello world", "", "日本 <|endoftext|>"]
    if file.endswith(".json"):
        other = Tokenizer.from_file(path)
        expected = [len(other.encode(t, add_special_tokens=False).ids) for t in texts]
    else:
        from sentencepiece import SentencePieceProcessor
        other = SentencePieceProcessor(model_file=path)
        expected = [len(other.encode(t)) for t in texts]
    found = token_counts.token_counts(frame(spark, list(enumerate(texts))), path, str(tmp_path / "cache")).collect()
    assert [r.n_tokens for r in sorted(found)] == expected


def test_packing(spark, library, tokenizer_file):
    rows = [(i, t) for i, t in odd_texts() if i is not None] + [(100 + k, "word " * (k % 7)) for k in range(500)]
    sequences, own = defaultdict(list), defaultdict(set)
    for r in packing.pack(frame(spark, rows), tokenizer_file).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        own[r.doc_id].add((r.piece, r.start, r.length, r.ids_crc32))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    total = 0
    for doc_id, text in rows:
        ids = np.array([*ids_of(library, text), 0], "<u4")
        total += len(ids)
        assert own[doc_id] == {(k, a, len(ids[a:a + 2048]), zlib.crc32(ids[a:a + 2048])) for k, a in enumerate(range(0, len(ids), 2048))}
    assert len(sequences) <= -(-total // 2048) + 1


def test_plan_places_every_piece_once():
    draw = random.Random(3)
    for _ in range(50):
        histogram = {draw.randint(1, 40): draw.randint(1, 30) for _ in range(draw.randint(1, 15))}
        filled = defaultdict(list)
        for length, first, last, each, sequence, offset in packing.plan_places(histogram, 40):
            for k in range(last - first + 1):
                filled[sequence + k // each].append((offset + k % each * length, length))
        assert sum(map(len, filled.values())) == sum(histogram.values())
        for places in filled.values():
            places.sort()
            assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
            assert sum(n for _, n in places) <= 40


def test_empty_table(spark, tokenizer_file, tmp_path):
    none = frame(spark, [])
    assert bpe.encoding_digests(none, tokenizer_file).count() == 0
    assert token_counts.token_counts(none, tokenizer_file, str(tmp_path / "cache")).count() == 0
    assert packing.pack(none, tokenizer_file).count() == 0
