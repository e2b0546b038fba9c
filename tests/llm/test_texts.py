"""Tokens, packing, fingerprints, language, quality and personal data."""

import base64
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from document_fixtures import documents, tokenizers
from pyspark.sql import functions as F

from loadgate.llm import byte_bpe, fingerprints, host_quality, language_id, packing, pii, token_counts
from loadgate.llm.text_chunks import split_words

#: Made-up odd texts: white space of all kinds, symbols, special strings, long runs.
ODD = [None, "", " ", "a", " \n \t x  y\x1c\x85z\xa0 　w", "don't we're _a_b_", "<|endoftext|> a<|endoftext|>b", "é äb \U0001f600",
       "a" * 3000, "é漢字1２٣" * 50, "the " * 2000, "\0\x01", "A man,a plan.\nA canal!", "\u0130's a\u0130'll \u0130-x"]
ROWS = list(enumerate(ODD)) + [(100 + i, "".join(random.Random(i).choices("ab cdé \n,.'1", k=300))) for i in range(40)]


def test_token_counts(documents, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    expected = {i: len(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False)) for i, text in ROWS}
    assert dict(documents(ROWS).select("doc_id", token_counts.token_count("text", path)).collect()) == expected


def test_byte_bpe_round_trip(documents, tokenizers):
    import tiktoken

    path = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN.replace(r"\P{White_Space}", r"\S").replace(r"[^\p{White_Space}", r"[^\s").replace(r"\p{White_Space}", r"\s"),
                                mergeable_ranks=ranks, special_tokens={})
    encoded = documents(ROWS).select("doc_id", "text", byte_bpe.encode("text", path).alias("ids"))
    for row in encoded.withColumn("decoded", byte_bpe.decode("ids", path)).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_packing(documents, tokenizers):
    from tokenizers import Tokenizer

    path, capacity = f"{tokenizers}/word_bpe_49k.json", 64
    rows = packing.pack_documents(documents(ROWS), path, capacity).collect()
    pieces = {(row.doc_id, row.piece): (row.start, row.length, row.ids_crc32) for row in rows}
    expected = {}
    for doc_id, text in ROWS:
        ids = np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected |= {(doc_id, i): (start, len(own := ids[start : start + capacity]), zlib.crc32(own.tobytes())) for i, start in enumerate(range(0, len(ids), capacity))}
    assert pieces == expected and len(rows) == len(expected)
    sequences = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= capacity
    assert len(sequences) <= 1.05 * sum(length for _, length, _ in expected.values()) / capacity + 1


def test_words_of_several_texts_share_one_dictionary():
    texts = pa.array(["left out", "one, the_end. e\u0301!", None, " ", "one.two <|x|>one."])[1:]
    words, places = split_words(texts, ("<|x|>",))
    assert words.to_pylist() == ["one", ",", "the", "_end", ".", "e\u0301!", "one.two", "<|x|>one."]
    assert places.tolist() == [0, 6, 6, 6, 8]
    assert len(split_words(pa.array(["a b, a", "b a"]))[0].dictionary) == 3


def test_many_small_items_of_one_size(spark):
    items = spark.range(5000).select(F.col("id").alias("item"), F.lit(10).cast("long").alias("length"))
    sequences = Counter(row.sequence_id for row in packing.pack(items, 100).collect())
    assert set(sequences.values()) == {10} and len(sequences) == 500


def test_fingerprints(documents):
    rows = [(i, text) for i, text in ROWS if text is None or len(text) < 2000]
    found = {row.doc_id: row for row in fingerprints.edited_documents(documents(rows), 5).withColumn("again", fingerprints.fingerprint("edited")).collect()}
    order = sorted(rows, reverse=True)
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        third = len(text) // 3
        row = found[doc_id]
        assert row.edited == text[: len(text) - third] + after[:third]
        assert row.fingerprint == fingerprints.digest(text.encode()) and row.next_fingerprint == fingerprints.digest(after.encode())
        assert row.edited_fingerprint == row.again
        assert (row.near_edited, row.near_next) == (fingerprints.likeness(row.fingerprint, row.again), fingerprints.likeness(row.fingerprint, row.next_fingerprint))
        assert fingerprints.likeness(row.fingerprint, row.fingerprint) == 1 and 0 <= fingerprints.likeness(row.fingerprint, row.again) <= 1


def test_language_held_out(spark, documents):
    vocabulary = {"x": "the of and thing with", "y": "der die und schön mit", "z": "los que año con para"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(vocabulary[lang].split(), k=rng.randrange(4, 60))), lang) for i in range(300) for lang in vocabulary]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(labelled.where("doc_id < 200"))
    tested = labelled.where("doc_id >= 200").select("lang", language_id.predict(spark, "text", *model).alias("found")).collect()
    assert sum(row.lang == row.found.lang for row in tested) > 0.98 * len(tested)
    odd = documents([(1, None), (2, "12 !"), (3, "")]).select(language_id.predict(spark, "text", *model).alias("found")).collect()
    assert {tuple(row.found) for row in odd} == {("und", 0.0)}
    assert language_id.fit(labelled.where("false"))[0] == []


def test_language_model_counts_every_document(spark):
    rows = spark.range(7000).selectExpr("id as doc_id", "'a' as text", "'x' as lang")
    _, matrix = language_id.fit(rows)
    buckets = 2**language_id.BUCKETS_LOG2
    # Each text is one n-gram of each order.
    assert np.allclose(np.sort(matrix[:-1, 0])[-3:], np.log(7000.5 / (3 * 7000 + buckets / 2)), atol=1e-4)


def test_usual_likelihoods_cover_every_held_out_document(spark):
    # Of the held-out texts, one in fifty is made up of letters that no other has.
    rows = spark.range(30000).selectExpr("id as doc_id", "if(crc32(cast(cast(id as string) as binary)) % 5 = 0 and id % 50 = 0, 'qqqq', 'aaaa') as text", "'x' as lang")
    model = language_id.fit(rows.where(~language_id.held_out()))
    found = rows.where(language_id.held_out()).select(language_id.likelihood(spark, "text", *model).alias("found")).select("found.*").toPandas()
    median, reach = language_id.usual_likelihoods(spark, rows)["x"]
    weight = np.sqrt(found["grams"] / (found["grams"] + language_id.SHORT_GRAMS))
    assert abs(median - found["mean"].median()) < 0.01
    assert abs(reach - ((median - found["mean"]) * weight).quantile(0.99)) < 0.1


def test_quality_measures(documents):
    rows = [*ROWS, (500, "one two three one two three four\n\nline\n line\nline\n"), (501, "a b a b a b")]
    for row in host_quality.measure(documents(rows), ("doc_id", "text")).collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        counts = Counter(windows)
        lines = [line for line in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(own), sum(map(len, own)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == len({j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)})


def test_host_verdicts_shrink_small_hosts(spark):
    good, bad = "n_words long, n_repeat_words long, n_dup_lines long, n_lines long, n_symbols long, word_chars long, source string", []
    bad += [(10, 0, 0, 1, 0, 50, "spam")] * 200 + [(10, 0, 0, 1, 0, 50, "small")]
    bad += [(100, 0, 0, 1, 0, 500, f"host{i}") for i in range(20) for _ in range(50)] + [(100, 0, 0, 1, 0, 500, None)]
    verdicts = {row.source: row.host_failed for row in host_quality.host_verdicts(spark.createDataFrame(bad, good)).collect()}
    assert verdicts["spam"] and not verdicts["small"] and not verdicts["host3"] and None not in verdicts


def test_personal_data(documents):
    # All addresses and numbers here are made up for the test.
    rows = [(1, "ü a.b@mail.example.com, 10.0.0.1 and +1 (269) 555-3296 4111111111111111 end"), (2, "x@y 1.2.3.999 4111111111111112"), (3, None),
            (4, "4111 1111 1111 1111 c@d.org_e@f.org")] + [(10 + i, f"mail u{i}@mail.example.com or +1 (269) 555-32{i:02}, card 4111111111111111.") for i in range(30)]
    table = documents(rows)
    spotted = table.select("doc_id", "text", pii.personal_spans(F.col("text"), pii.fit(table)).alias("found")).select("doc_id", "text", "found.*")
    found = {row.doc_id: row for row in spotted.withColumn("clean", pii.redact(F.col("text"), F.col("every"))).collect()}
    spans = lambda own: [(s.kind, s.start, s.end) for s in own]
    assert spans(found[1].plain) == [("email", 2, 22), ("ip", 24, 32)]
    assert spans(found[1].every) == [("email", 2, 22), ("ip", 24, 32), ("phone", 37, 54), ("card", 55, 71)]
    assert found[1].clean == "ü <email>, <ip> and <phone> <card> end"
    assert not found[2].every and not found[3].every
    assert spans(found[4].plain) == [("card", 0, 19), ("email", 20, 27), ("email", 27, 35)]


def passes_luhn(digits):
    own = [int(c) for c in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, digits: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, digits: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, digits: 14 <= len(digits) <= 19 and passes_luhn(digits)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, digits: 10 <= len(digits) <= 15),
}


def test_plain_personal_spans_equal_plain_expressions(documents):
    # Random mixtures of made-up pieces of addresses and numbers.
    rng = random.Random(8)
    parts = ["4111 1111 1111 1111", "4111111111111111", "+1 (269) 555-3296", "+", "10.0.0.1", "256.1.1.1", ".", "@", "a.b", "mail.example", "com", "-", " ", "7", "42", "é\U0001f600", "\n", "(20) 7946 0958"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(25)))) for i in range(600)]
    spotted = documents(rows).select("text", pii.personal_spans(F.col("text"), {}).alias("found")).select("text", "found.*").collect()
    for row in spotted:
        expected = sorted((m.start(), order, m.end(), kind) for order, (kind, (pattern, check)) in enumerate(PERSONAL.items())
                          for m in re.finditer(pattern, row.text) if check(m, re.sub("[^0-9]", "", m[0])))
        assert [tuple(span) for span in row.plain] == expected == [tuple(span) for span in row.every]


def test_phone_without_country_code_is_proposed(documents):
    # Made-up numbers; none has a plus sign.
    rows = [(i, f"call (20) 7946 09{i:02}.") for i in range(10, 60)]
    proposed = documents(rows).select(F.size(pii._proposed(F.col("text"), pii.KINDS[3])).alias("n")).collect()
    assert {row.n for row in proposed} == {1}


def test_many_numbers_in_one_text(documents):
    # Made-up numbers, so many that time growing with their square would show.
    text = "call +1 (269) 555-3296 or 10.0.0.1, " * 20_000
    row = documents([(1, text)]).select("text", pii.personal_spans(F.col("text"), {"phone": [0.0] * 6}).alias("found")).select("text", "found.*").withColumn(
        "clean", pii.redact(F.col("text"), F.col("every"))).first()
    assert len(row.plain) == 40_000 and row.clean == "call <phone> or <ip>, " * 20_000
