"""Token ids, packing and token files against the tokenizers library; ring sharding against its laws."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from viatico.llm import arrays, packing, sharding, token_shards
from viatico.llm.tokens import encoder, tokenizer_path


def library_ids(text, end_id):
    return encoder(tokenizer_path()).tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]


def test_pieces_give_the_library_ids():
    rng = np.random.default_rng(1)
    texts = ["", "it's 'stop' we'll''s don't ", " \n y\n\n z\t", "'re", "<|endoftext|> a", "\x1c a\x1cb", "a  b\u0085c"]
    texts += ["".join(rng.choice(list("ab's'tdlver  \n1é!\t.中"), 25)) for _ in range(1500)]
    ids, counts = encoder(tokenizer_path()).encode(pa.array(texts, pa.large_string()), 9)
    found = np.split(ids, np.cumsum(counts)[:-1])
    for text, got in zip(texts, found):
        assert got.tolist() == library_ids(text, 9), repr(text)


def test_word_hashes_do_not_depend_on_place():
    texts = pa.array(["a bc a", "bc", "x" * 700_000 + " bc " + "y" * 600_000], pa.large_string())
    words = arrays.cut(texts, arrays.SPACED)
    assert words.counts.tolist() == [3, 1, 3]
    assert words.hashes[1] == words.hashes[3] == words.hashes[5] and words.hashes[0] == words.hashes[2]
    assert len(set(words.hashes.tolist())) == 4


def test_packing_places_every_token_once(odd_docs, no_docs):
    pieces = packing.pack(odd_docs, tokenizer_path(), end_id=1, capacity=256).collect()
    texts = defaultdict(list)
    for row in odd_docs.collect():
        texts[row.doc_id].append(row.text)
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        documents[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, len(ids)))
    for doc, copies in texts.items():
        want = library_ids(copies[0], 1)
        got = sorted(documents.pop(doc), key=lambda x: x[0])
        assert Counter(i for _, ids, _ in got for i in ids) == Counter(want * len(copies))
        if len(copies) == 1:
            assert [i for _, ids, _ in got for i in ids] == want and {n for *_, n in got} == {len(want)}
    assert not documents
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at == 256 or at & (at - 1) == 0
    assert packing.pack(no_docs, tokenizer_path(), end_id=1).count() == 0


@pytest.mark.parametrize("ids", [[5], [0, 0, 0], [7, 1, 7, 50256, 2, 7] * 700, list(range(70_000))])
def test_wavelet_matrix_answers_like_the_list(ids):
    matrix = token_shards.WaveletMatrix.build(np.array(ids, np.uint32))
    assert matrix.decode().tolist() == ids
    for at in {0, len(ids) // 2, len(ids) - 1}:
        assert matrix.access(at) == ids[at]
        assert matrix.rank(ids[at], at) == ids[:at].count(ids[at])
        assert matrix.select(ids[at], ids[:at].count(ids[at])) == at
    assert matrix.rank(ids[0]) == ids.count(ids[0])
    assert matrix.select(ids[0], ids.count(ids[0])) == -1 and matrix.rank(123_456) == 0


def test_token_files_round_trip(spark, odd_docs, no_docs, scratch_dir):
    path = f"{scratch_dir}/shards"
    token_shards.write_shards(odd_docs, path, tokenizer_path(), end_id=2, shard_tokens=4000)
    assert spark.read.parquet(path).count() > 2
    got = sorted((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist())
                 for r in token_shards.read_documents(spark, path).collect())
    rows = sorted(odd_docs.select("doc_id", F.coalesce("text", F.lit(""))).collect())
    at = 0
    for (start, doc_id, ids), (want_id, text) in zip(got, rows, strict=True):
        assert (start, doc_id, ids) == (at, want_id, library_ids(text, 2))
        at += len(ids)
    token_shards.write_shards(no_docs, f"{scratch_dir}/none", tokenizer_path(), end_id=2)
    assert token_shards.read_documents(spark, f"{scratch_dir}/none").count() == 0


def test_shards_are_even_and_slots_gapless(odd_docs, no_docs, spark):
    rows = sharding.assign(odd_docs, shards=7).collect()
    assert len(rows) == odd_docs.count()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r.slot)
    sizes = [len(by_shard[s]) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert sharding.assign(no_docs, shards=7).count() == 0
    few = spark.createDataFrame([(1, None), (None, "a")], "doc_id long, text string")
    assert sorted(r.shard for r in sharding.assign(few, shards=7).collect()) == [0, 1]


def test_one_more_shard_moves_few_documents(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    before = {r.doc_id: r.shard for r in sharding.assign(docs, 10, slack=0.1, virtual_nodes=200).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign(docs, 11, slack=0.1, virtual_nodes=200).collect()}
    moved = sum(before[d] != after[d] for d in before)
    assert moved < 0.25 * len(before)  # a plain modulus would move ten elevenths
    assert max(Counter(after.values()).values()) <= -(-int(20_000 * 1.1) // 11)
