"""Operators that look at one document at a time: quality, language, secrets and tokens."""

import base64
import os
import random
import time
import uuid
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardflow.llm import bytebpe, editcounts, language, packing, repetition, secrets, tokenstore, wordtokens

SCHEMA = "doc_id bigint, text string, lang string, score string, ids string, n_chars int"
# Made-up texts: empty, blank, repeated, very long, of one word, with odd white space and marks.
ODD = [None, "", " \n ", "a", "the cat " * 30000, "x" * 100_000, "same text", "same text", "A b c  d\t e\x1cf", "it's 100% <|endoftext|> café́ ẛ̣!"]


@pytest.fixture(scope="module")
def odd(spark):
    """Rows whose other columns are named like the operators' results, one of them repeated."""
    rows = [(i, t, None, "s", "i", None) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def words():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def word_ids(words):
    return wordtokens.WordIds(words)


@pytest.fixture(scope="module")
def encoder(ranks):
    return bytebpe.ByteBPE({base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks, "rb"))})


@pytest.fixture(scope="module")
def merging(encoder):
    """The public library's own encoder of the same vocabulary."""
    return tiktoken.Encoding("own", pat_str=bytebpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


@given(st.lists(st.integers(0, 3), max_size=30))
@settings(max_examples=150, deadline=None)
def test_longest_repeats_match_comparing_all_places(codes):
    def common(i, j):
        return next((k for k in range(len(codes)) if max(i, j) + k >= len(codes) or codes[i + k] != codes[j + k]), 0)
    want = [max((common(i, j) for j in range(len(codes)) if i != j), default=0) for i in range(len(codes))]
    assert repetition.longest_repeats(np.array(codes, np.int64)).tolist() == want


def test_quality_figures_match_counting(spark, odd, empty):
    random.seed(1)
    texts = [" ".join(random.choice(["ab", "c#", "dé", "e$\n", "f"]) for _ in range(random.randint(0, 120))) for _ in range(40)]
    rows = repetition.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for row in rows:
        text = texts[row["doc_id"]]
        w = text.split()
        seen = Counter(zip(w, w[1:], w[2:]))
        inside = {k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(i, i + 3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (row["n_words"], row["n_repeat_words"], row["n_dup_lines"]) == (len(w), len(inside), len(lines) - len(set(lines)))
        assert (row["word_chars"], row["n_symbols"]) == (len("".join(w)), sum(text.count(c) for c in "#*$%&|<>"))
        assert row["base_failed"] == (len(w) < 50 or 2 * len(inside) > len(w))
    found = {r["doc_id"]: r for r in repetition.score_documents(odd).collect()}
    assert len(found) == len(ODD) and not any(r["kept"] for r in found.values())
    assert found[4]["n_repeat_words"] == found[4]["n_words"] == 60000
    assert repetition.score_documents(empty).count() == 0


def test_passages_that_repeat_are_rejected(spark):
    fresh = [" ".join(f"w{k}-{i}" for i in range(300)) for k in range(2)]
    texts = [fresh[0], f"{fresh[0]} {fresh[1]} {fresh[0]}", " ".join([*fresh, *fresh[0].split()[:40]])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, kept string")
    assert [r["doc_id"] for r in repetition.keep_good(docs).orderBy("doc_id").collect()] == [0, 2]


def test_languages_are_told_apart_on_held_out_texts(spark, sf001, odd, empty):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(docs.where(~language.held_out()))
    found = language.identify(docs.where(language.held_out()), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    rows = {r["doc_id"]: r for r in language.identify(odd, model).collect()}
    assert [rows[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and rows[3]["lang_pred"] != "und"
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert language.identify(empty, model).count() == 0
    nothing = language.train(odd)  # no row has a language
    assert {r["lang_pred"] for r in language.identify(odd, nothing).collect()} == {"und"}
    assert language.keep_known(odd, nothing).count() == len(ODD) + 1 - 3


def test_copies_count_once_when_languages_are_learned(spark):
    rows = [(f"some english words {i}", "en") for i in range(50)] + [(f"quelques mots ici {i}", "fr") for i in range(50)]
    once = language.train(spark.createDataFrame(rows, "text string, lang string"))
    copied = language.train(spark.createDataFrame(rows + rows[:1] * 500, "text string, lang string"))
    assert (once.odds == copied.odds).all() and (once.trust == copied.trust).all()


@pytest.mark.parametrize("n", [1, 2, 3, 5, 6, 20])
def test_codewords_differ(n):
    code = language.codewords(n)
    assert code.shape[0] == n and len({tuple(c) for c in code}) == n
    if n > 2:
        assert min((code[i] != code[j]).sum() for i in range(n) for j in range(i)) >= (2 if n == 3 else 3)


def test_outvoted_bits_still_give_the_language():
    code = language.codewords(5)
    letters = "abcde"
    model = language.LanguageModel(list(letters), code, np.zeros((language.BUCKETS, code.shape[1])), np.ones_like(code))
    for i, word in enumerate(code):
        answers = word * 3
        answers[[0, 4, 9]] *= -1  # three classifiers are wrong
        object.__setattr__(model, "margins", lambda texts, answers=answers: answers[None])
        assert model.predict(["text"])[0] == [letters[i]]


def test_secrets_made_up_for_the_test(spark, odd, empty):
    # None of these credentials is real.
    token = "".join(random.Random(1).choices(secrets.ENCODINGS["base64"][:62], k=44))
    text = f"café Password: 'hunter2-hunter2' AKIA{'Q7' * 8} {'0f' * 20} secret=short and {token}, thequickbrownfoxjumpsoverthelazydog"
    spans = secrets.find_secrets(text)
    assert [(secrets.KINDS[s.kind], text[s.start:s.end]) for s in spans] == [
        ("assign", "Password: 'hunter2-hunter2"), ("access", "AKIA" + "Q7" * 8), ("hex", "0f" * 20), ("random", token)]
    docs = spark.createDataFrame([(1, text, "x", len(text))], "doc_id bigint, text string, spans string, n_chars int")
    clean = secrets.redact(docs).first()
    assert clean["text"].count("[secret]") == 4 and token not in clean["text"] and clean["n_chars"] == len(clean["text"])
    assert [r["text"] for r in secrets.redact(odd).orderBy("doc_id").collect()] == [*ODD[:7], ODD[6], *ODD[7:]]
    assert secrets.scan(odd).where("size(spans) = 0").count() == len(ODD) + 1
    assert secrets.scan(empty).count() == 0


@pytest.mark.parametrize("name", ["AWS_SECRET_ACCESS_KEY=", "private_key=", "https://example.org/files/report?sig=", "?name="])
def test_values_are_judged_apart_from_their_names(name):
    # The value is made up for the test.
    value = "".join(random.Random(5).choices(secrets.ENCODINGS["base64"], k=40)) + "=="
    text = f"set {name}{value} here"
    assert [text[s.start:s.end] for s in secrets.find_secrets(text)] == [value]


def test_random_tokens_are_found_and_words_are_not():
    random.seed(4)
    letters = secrets.ENCODINGS["base64"][:62]
    keys = ["".join(random.choices(letters, k=40)) for _ in range(300)]
    assert sum(secrets.chance_as_text(k) < 0.001 for k in keys) > 270
    parts = ["get", "User", "Name", "from", "data", "base", "table", "2024", "Index", "value"]
    names = ["".join(random.choices(parts, k=8)) for _ in range(300)]
    assert sum(secrets.chance_as_text(k) < 0.001 for k in names) < 6


@pytest.mark.parametrize("name", sorted(set(secrets.ENCODINGS) - {"decimal"}))
def test_random_keys_of_every_alphabet_and_length_are_found(name):
    random.seed(7)
    for length, least in [(24, 0.65), (40, 0.88), (64, 0.95)]:
        keys = ["".join(random.choices(secrets.ENCODINGS[name], k=length)) for _ in range(300)]
        assert sum(secrets.chance_as_text(k) < 0.001 for k in keys) > least * len(keys)


def test_record_names_and_encoded_text_are_not_keys():
    random.seed(9)
    uuids = [str(uuid.UUID(int=random.getrandbits(128))) for _ in range(300)]
    texts = [base64.b64encode(" ".join(random.choices("the patient went home after some days".split(), k=9)).encode()).decode() for _ in range(300)]
    assert not any(secrets.chance_as_text(t) < 0.001 for t in uuids + texts)


def seconds(function, *args):
    start = time.process_time()
    function(*args)
    return time.process_time() - start


def test_long_texts_take_time_in_proportion(encoder):
    random.seed(10)
    run = "".join(random.choices("abcdefgh", k=200_000))
    encoder.encode(run[:1000])
    assert seconds(encoder.encode, run) < 4 * seconds(encoder.encode, run[:100_000]) + 0.2
    keys = [f"{random.getrandbits(160):040x}" for _ in range(40_000)]  # made up for the test
    assert seconds(secrets.find_secrets, " ".join(keys)) < 4 * seconds(secrets.find_secrets, " ".join(keys[:20_000])) + 0.2


@pytest.mark.parametrize("case", [str.lower, str.upper])
def test_joined_words_of_one_case_are_not_keys(case):
    random.seed(8)
    words = "patient record table schnelle entlassung krankenhaus quelque chose beaucoup hospital salida nombre".split()
    names = [case("".join(random.choices(words, k=5))) for _ in range(300)]
    assert sum(secrets.chance_as_text(n) < 0.001 for n in names) < 6


@given(st.text(alphabet=st.one_of(st.sampled_from("abcthe ing'sll \n\t\x1c\x85 ."), st.characters(codec="utf-8")), max_size=40))
@settings(max_examples=300, deadline=None)
def test_byte_bpe_equals_merging(encoder, merging, text):
    ids = encoder.encode(text).tolist()
    assert ids == merging.encode_ordinary(text)
    assert encoder.decode(ids) == text.encode()


def test_byte_bpe_of_documents(spark, odd, empty, ranks, merging):
    encoded = bytebpe.encode_documents(odd, ranks)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {i: merging.encode_ordinary(t or "") for i, t in enumerate(ODD)}
    assert {r["doc_id"]: bytes(r["content"]).decode() for r in bytebpe.decode_documents(encoded, ranks).collect()} == {i: t or "" for i, t in enumerate(ODD)}
    assert bytebpe.digest_documents(odd, ranks).count() == len(ODD) + 1
    assert bytebpe.digest_documents(empty, ranks).count() == 0


@given(st.text(alphabet="ab 'st.\n", max_size=60), st.lists(st.tuples(st.integers(0, 60), st.integers(0, 9), st.text(alphabet="xy \n", max_size=4)), max_size=5))
@settings(max_examples=200, deadline=None)
def test_counts_follow_edits(encoder, text, edits):
    tree = editcounts.CountTree(text, lambda part: len(encoder.encode(part)))
    for start, length, new in edits:
        start = min(start, len(text))
        end = min(start + length, len(text))
        tree.edit(start, end, new)
        text = text[:start] + new + text[end:]
        assert tree.text == text and tree.n_tokens == len(encoder.encode(text))
        tree = editcounts.CountTree(text, tree.count, tree.stored())


@given(st.text(alphabet="ab 'st.\n", max_size=60), st.lists(st.tuples(st.integers(0, 60), st.integers(0, 9), st.text(alphabet="xy \n", max_size=20)), max_size=9))
@settings(max_examples=200, deadline=None)
def test_counts_follow_edits_in_short_leaves(encoder, text, edits):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(editcounts, "LEAF", 3)
        tree = editcounts.CountTree(text, lambda part: len(encoder.encode(part)))
        for start, length, new in edits:
            start = min(start, len(text))
            end = min(start + length, len(text))
            tree.edit(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.text == text and tree.n_tokens == len(encoder.encode(text))


def test_an_edit_encodes_a_small_part(spark, encoder, odd, empty, ranks):
    text = "some words and more " * 5000
    tree = editcounts.CountTree(text, lambda part: len(encoder.encode(part)))
    tree.edit(50_000, 50_010, "other things")
    assert tree.recounted < 3 * editcounts.LEAF
    assert tree.n_tokens == len(encoder.encode(text[:50_000] + "other things" + text[50_010:]))
    counted = editcounts.count_documents(odd, ranks)
    assert editcounts.edit_documents(counted, ranks, editcounts.masked_addresses).where("n_tokens = n_tokens_after").count() == len(ODD) + 1
    assert editcounts.edit_documents(editcounts.count_documents(empty, ranks), ranks, editcounts.masked_addresses).count() == 0


def test_stored_counts_serve_later_edits(spark, encoder, ranks, tmp_path):
    """Made-up addresses; the second job starts from what the first has stored."""
    text = "some words and more " * 2000 + "ann@example.org wrote to bob@example.org " + "and so on " * 2000
    editcounts.count_documents(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string"), ranks).write.parquet(f"{tmp_path}/0")
    masked = editcounts.edit_documents(spark.read.parquet(f"{tmp_path}/0"), ranks, editcounts.masked_addresses)
    masked.write.parquet(f"{tmp_path}/1")
    again = editcounts.edit_documents(spark.read.parquet(f"{tmp_path}/1"), ranks, lambda text: [(0, 4, "Few")] if text else [(0, 0, "new text")])
    first, second = again.orderBy("doc_id").collect()
    want = "Few" + text.replace("ann@example.org", "[email]").replace("bob@example.org", "[email]")[4:]
    assert (first["text"], first["n_tokens_after"], second["text"]) == (want, len(encoder.encode(want)), "new text")
    assert first["n_tokens"] == masked.where("doc_id = 1").first()["n_tokens_after"]
    assert first["n_chars_recounted"] < 3 * editcounts.LEAF and second["n_tokens_after"] == len(encoder.encode("new text"))


def test_leaves_stay_short_while_a_text_grows(encoder):
    text = "some words and more " * 200
    tree = editcounts.CountTree(text, lambda part: len(encoder.encode(part)))
    for _ in range(600):
        tree.edit(1000, 1000, " inserted words")
        text = f"{text[:1000]} inserted words{text[1000:]}"
    assert tree.text == text and tree.n_tokens == len(encoder.encode(text))
    assert max(map(len, tree.leaves)) < (editcounts.LONG + 1) * editcounts.LEAF


@pytest.fixture(scope="module")
def expected(words):
    tokenizer = Tokenizer.from_file(words)
    tokenizer.encode_special_tokens = True
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in ODD]


def test_store_returns_every_id(spark, odd, empty, words, expected, tmp_path):
    tokenstore.write_store(odd, f"{tmp_path}/a", words)
    rows = tokenstore.summarise_store(spark, f"{tmp_path}/a").orderBy("start").collect()
    order = [*range(7), *range(6, len(ODD))]
    assert [r["doc_id"] for r in rows] == order
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(expected[i]) for i in order[:-1])]).tolist()
    assert [r["ids_crc32"] for r in rows] == [crc32(expected[i].tobytes()) for i in order]
    assert [x.tolist() for x in tokenstore.fetch(spark, f"{tmp_path}/a", 6)] == [expected[6].tolist()] * 2
    assert tokenstore.fetch(spark, f"{tmp_path}/a", 99) == []
    tokenstore.write_store(empty, f"{tmp_path}/b", words)
    assert tokenstore.summarise_store(spark, f"{tmp_path}/b").count() == 0


def test_dictionary_sample_is_bounded(spark, words, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(tokenstore, "SAMPLE", 20)
    monkeypatch.setattr(tokenstore, "train_dictionary", lambda samples: seen.extend(samples) or b"any bytes")
    rows = [(None, f"text number {i}") for i in range(600)] + [(None, "a copy")] * 300 + [(None, f"{i} long " * 20_000) for i in range(100)]
    tokenstore.write_store(spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path), words)
    assert 0 < len(seen) <= 40 and max(map(len, seen)) <= tokenstore.SAMPLE_BYTES
    stored = tokenstore.summarise_store(spark, str(tmp_path))
    assert stored.count() == len(rows) and stored.where("n_tokens > 20000").count() == 100


def test_packing_places_every_id_once(spark, odd, empty, words, expected):
    rows = packing.pack(odd, words).collect()
    repeated = Counter(r["doc_id"] for r in rows if r["start"] == 0)
    assert repeated == Counter([*range(len(ODD)), 6])
    sequences: dict[int, list] = {}
    for r in rows:
        assert r["ids"] == expected[r["doc_id"]][r["start"]:r["start"] + r["length"]].view("<i4").tolist()
        assert r["doc_tokens"] == len(expected[r["doc_id"]])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(map(len, expected)) + len(expected[6])
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.LENGTH and end & (end - 1) == 0
    assert packing.pack(empty, words).count() == 0


def test_sequences_cost_about_the_same():
    random.seed(2)
    lengths = [min(2048, int(random.expovariate(1 / 400)) + 1) for _ in range(2000)]
    rest = -sum(lengths) % 2048
    rooms = [2048] * ((sum(lengths) + rest) // 2048)
    placed = packing.place([(i, 0, n) for i, n in enumerate([*lengths, rest])], rooms)

    def spread(groups):
        costs = np.array([sum(map(packing.cost, g)) for g in groups.values()])
        return costs.std() / costs.mean()

    balanced: dict[int, list[int]] = {}
    for _, _, n, sequence, _ in placed:
        balanced.setdefault(sequence, []).append(n)
    in_order, room, at = {0: []}, 2048, 0
    for n in sorted(lengths, reverse=True):
        while n:
            cut = min(n, room)
            in_order.setdefault(at, []).append(cut)
            n, room = n - cut, room - cut
            at, room = (at + 1, 2048) if not room else (at, room)
    assert spread(balanced) < spread(in_order)


@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("İıŞK.,!'é̇ẞΣ"), st.characters(codec="utf-8")), min_size=1, max_size=8), max_size=6))
@settings(max_examples=400, deadline=None)
@example(["KİŞİ."])
def test_word_ids_equal_those_of_the_tokenizer(word_ids, parts):
    text = " ".join(parts)
    assert word_ids.encode(text.encode()).tolist() == word_ids.tokenizer.encode(text, add_special_tokens=False).ids
