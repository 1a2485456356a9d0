"""The text jobs over whole tables against plain Python."""

import os
import struct
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force as plain
from wordtide.llm import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_contamination(spark, data_dir):
    docs, items = table(data_dir, "documents"), table(data_dir, "benchmark")
    expected = plain.contamination(docs, items)
    assert any(r[-1] for r in expected)
    assert rows(queries.benchmark_contamination(spark, data_dir)) == expected


def test_secrets(spark, data_dir):
    found = {r.doc_id: r for r in queries.secrets(spark, data_dir).collect()}
    names = ["assign", "access", "hex"]
    for doc in table(data_dir, "documents"):
        spans = plain.known_secrets(doc["text"])
        known = [f"{names[k]}:{a}:{b}" for a, k, b in spans]
        r = found[doc["doc_id"]]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == n for _, k, _ in spans) for n in range(3))
        assert r.base_sha256 == plain.sha(",".join(known))
        assert set(known) <= set(r.spans.split(","))


def test_quality(spark, data_dir):
    found = {r[0]: tuple(r)[1:] for r in queries.quality_verdicts(spark, data_dir).collect()}
    labels = {r["doc_id"]: r["quality"] for r in table(data_dir, "labels")}
    for doc in table(data_dir, "documents"):
        *measured, failed, kept = found[doc["doc_id"]]
        assert tuple(measured) == plain.measures(doc["text"])
        assert failed == (measured[0] < 50 or 100 * measured[4] > 50 * measured[0])
        assert not (kept and failed)
    judged = [(found[i][-1], q) for i, q in labels.items() if q is not None and not found[i][-2]]
    assert sum(kept == bool(q) for kept, q in judged) > 0.95 * len(judged)


def test_languages(spark, data_dir):
    found = {r.doc_id: r for r in queries.document_languages(spark, data_dir).collect()}
    docs = table(data_dir, "documents")
    assert found.keys() == {d["doc_id"] for d in docs}
    right = total = 0
    for doc in docs:
        r = found[doc["doc_id"]]
        assert r.held_out == (plain.part(doc["doc_id"], 4) == 2) and 0 <= r.score <= 1
        if not any(c.isalpha() for c in doc["text"] or ""):
            assert r.lang_pred == "und"
        elif r.held_out and doc["lang"]:
            right, total = right + (r.lang_pred == doc["lang"]), total + 1
    assert right > 0.95 * total


def test_shards(spark, data_dir):
    docs = {d["doc_id"]: (d["text"] or "").encode() for d in table(data_dir, "documents")}
    found = queries.document_shards(spark, data_dir).collect()
    places, load = defaultdict(list), defaultdict(int)
    assert len(found) == len(docs)
    for r in found:
        text = docs[r.doc_id]
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        places[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert set(places) == set(range(16))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(load.values()) - min(load.values()) <= max(map(len, docs.values())) + 1


def test_likelihoods(spark, data_dir):
    docs = table(data_dir, "documents")
    expected = plain.word_baseline(docs, lambda i: plain.part(i, 10) == 0)
    found = queries.document_likelihoods(spark, data_dir).collect()
    assert len(found) == len(docs)
    for r in found:
        tokens, known, total, base = expected[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (tokens, known, total)
        assert r.base_score == pytest.approx(base) and r.score < 0
        assert r.held_out == (plain.part(r.doc_id, 10) == 0)


def test_lines(spark, data_dir):
    expected = plain.unrepeated(table(data_dir, "documents"))
    assert sum(n for _, n, _ in expected.values()) > 0
    assert rows(queries.unrepeated_lines(spark, data_dir)) == {
        (i, n, dropped, plain.sha(text)) for i, (n, dropped, text) in expected.items()}


def test_near_copies(spark, data_dir):
    prints = {d["doc_id"]: plain.fingerprint(d["text"]) for d in table(data_dir, "documents")}
    groups = plain.components(prints)
    assert rows(queries.near_copies(spark, data_dir)) == {(i, f"{fp:016x}", groups[i]) for i, fp in prints.items()}


def test_packing(spark, data_dir):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = table(data_dir, "documents")
    ids = {d["doc_id"]: [*e.ids, 0] for d, e in zip(docs, encoder.encode_batch([d["text"] or "" for d in docs], add_special_tokens=False))}
    found = queries.packed_sequences(spark, data_dir).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and zlib.crc32(struct.pack(f"<{r.length}I", *part)) == r.ids_crc32
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, tokens in ids.items():
        own = sorted(pieces[doc_id])
        assert [p for p, _, _ in own] == list(range(len(own))) and sum(n for _, _, n in own) == len(tokens)
        assert all(n == 2048 for _, _, n in own[1:])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    least = -(-sum(map(len, ids.values())) // 2048)
    assert len(sequences) <= 1.05 * least + 1
