"""Jobs over a folder of tables return the figures that plain versions of the same work give."""

import base64
import os
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from test_corpus import without_repeats
from tokenizers import Tokenizer

import corpus_pipeline
from wardflow.llm import bytebpe, language, packing, repeats, secrets, tokenstore


def read_texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    return {r["doc_id"]: r["text"] or "" for r in rows}


@pytest.fixture(scope="module")
def texts(spark, tiny):
    return read_texts(spark, tiny)


@pytest.fixture(scope="module")
def word_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}


def test_repeats(spark, tiny, texts):
    want = without_repeats(texts.values(), 35)
    found = sorted(map(tuple, repeats.documents_without_repeats(spark, tiny).collect()))
    assert found == [(i, n, gone, sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in zip(texts, want, strict=True)]
    assert any(gone for _, gone, _ in want)


def test_byte_bpe(spark, tiny, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encode = tiktoken.Encoding("own", pat_str=bytebpe.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    want = [(i, len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(t.encode()).hexdigest()) for i, t in texts.items() for ids in [encode(t)]]
    assert sorted(map(tuple, bytebpe.byte_bpe_digests(spark, tiny).collect())) == want


def test_token_store(spark, tiny, word_ids):
    starts = np.cumsum([0, *map(len, word_ids.values())]).tolist()
    want = [(i, start, len(ids), crc32(ids.tobytes())) for (i, ids), start in zip(word_ids.items(), starts, strict=False)]
    assert sorted(map(tuple, tokenstore.stored_token_ids(spark, tiny).collect())) == want


def test_packed_sequences(spark, tiny, word_ids):
    lengths: dict[int, int] = {}
    for r in packing.packed_sequences(spark, tiny).collect():
        ids = word_ids[r["doc_id"]]
        assert r["doc_tokens"] == len(ids) and r["ids_crc32"] == crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
        lengths[r["sequence_id"]] = lengths.get(r["sequence_id"], 0) + r["length"]
    assert sum(lengths.values()) == sum(map(len, word_ids.values())) and max(lengths.values()) <= 2048


def test_secret_spans(spark, sf001):
    """The named kinds, found with one pattern each and checked for length afterwards."""
    assign = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = [("assign", assign, lambda m: len(m[1]) >= 8), ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16), ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32)]
    found = {r["doc_id"]: r for r in secrets.secret_spans(spark, sf001).collect()}
    total = 0
    for i, text in read_texts(spark, sf001).items():
        spans = sorted((m.start(), k, m.end()) for k, (_, pattern, long) in enumerate(kinds) for m in pattern.finditer(text) if long(m))
        joined = ",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in spans)
        assert [found[i][f"n_{kind}"] for kind, *_ in kinds] == [sum(k == n for _, k, _ in spans) for n in range(3)]
        assert found[i]["base_sha256"] == sha256(joined.encode()).hexdigest() and set(joined.split(",")) <= {"", *found[i]["spans"].split(",")}
        total += len(spans)
    assert total


def test_document_languages(spark, tiny, texts):
    found = {r["doc_id"]: r for r in language.document_languages(spark, tiny).collect()}
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "lang").collect()}
    assert {i: r["held_out"] for i, r in found.items()} == {i: crc32(str(i).encode()) % 5 == 0 for i in texts}
    judged = [i for i, r in found.items() if r["held_out"] and known[i] and re.search("[a-z]", texts[i])]
    assert sum(found[i]["lang_pred"] == known[i] for i in judged) > 0.95 * len(judged)


def test_pipeline_stages_follow_each_other(spark, tiny, texts):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    kept, counts = docs, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, tiny).collect(), docs.schema)
        counts.append(kept.count())
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[1] and counts[2] > counts[3] == counts[4] > 0
    pieces = corpus_pipeline.run(spark, tiny)
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == {r["doc_id"] for r in kept.select("doc_id").collect()}
