"""Operators on documents against brute force over small rows that the tests make up."""

import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quakeframe.llm import language, licenses, mixing, packing, personal_data, simhash
from quakeframe.llm.tokens import TextEncoder, default_tokenizer
from quakeframe.operators import components
from quakeframe.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, length string, block string"

# Made-up texts, some odd on purpose: nulls, blanks, long runs, repeated rows, invented personal data.
TEXTS = [
    None, "", "  \n ", "one", "a" * 30_000, "word " * 9_000, "x<|endoftext|>  y\n\n z", "é😀 mail a.b@c.de now",
    "call +1 (555) 010-0199 or +49 30 1234567", "1.2.3.4.5.6.7.8 999.1.1.1 0001.02.3.255", "a@b.c_d@e.f x@y",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111", "Released under the MIT License. All  rights-reserved",
    "CC BY cc-by GNU General Public License", "1 " * 5_000, "the quick brown fox jumps over the lazy dog", "the quick brown fox jumps over the lazy dog",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "hot" if i % 3 else None, 0, "r", "l", "b") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], rows[8]], SCHEMA)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_ids_equal_the_tokenizer_file():
    other = Tokenizer.from_file(default_tokenizer().replace(".tiktoken", ".json"))
    encoder = TextEncoder(default_tokenizer())
    for text in filter(None, TEXTS):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == other.encode(text, add_special_tokens=False).ids


def test_packing_places_every_piece_once(documents, no_documents):
    packed = packing.pack_documents(documents, capacity=100).toPandas().sort_values(["sequence_id", "offset"])
    groups = packed.groupby("sequence_id")
    assert (groups["length"].cumsum() - packed["length"] == packed["offset"]).all()
    assert groups["length"].sum().max() <= 100
    encoder = TextEncoder(default_tokenizer())
    sizes = {i: len(encoder.ids(t or "")) // 4 + 1 for i, t in enumerate(TEXTS)}
    found = packed.groupby("doc_id")["length"].sum().to_dict()
    assert found == {i: n * (2 if i in (3, 8) else 1) for i, n in sizes.items()}
    assert (packed[packed["piece"] > 0]["length"] == 100).all()
    assert groups.ngroups <= packed["length"].sum() / 100 + 2
    assert packing.pack_documents(no_documents).count() == 0


def test_plan_uses_all_pieces_and_pairs_large_ones():
    counts = {60: 3, 40: 2, 35: 3, 20: 4, 1: 7}
    plan = packing.plan_sequences(counts, 100)
    used = {n: sum(k * c for k, contents in plan for m, c in contents if m == n) for n in counts}
    assert used == counts and all(sum(n * c for n, c in contents) <= 100 for _, contents in plan)
    assert sum(k for k, _ in plan) == 5


def test_mixing_keeps_every_document_and_the_limit(spark, no_documents):
    rows = [(i, f"some words {i}", "en", "large" if i < 900 else "small" if i < 990 else None, 0, "r", "l", "b") for i in range(1000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, max_epochs=3.5)
    assert mixed.columns == [*[c for c in docs.columns if c != "block"], "block", "position"]
    counts = {(r["source"]): (r["n"], r["d"]) for r in mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.count_distinct("doc_id").alias("d")).collect()}
    assert counts["large"] == (900, 900) and counts["small"][1] == 90 and counts[None][1] == 10
    assert 34 <= counts[None][0] <= 35 and 90 < counts["small"][0] < counts[None][0] * 9
    assert mixed.where("position < 0 OR position > 1").isEmpty()
    assert mixing.mix_sources(no_documents).count() == 0


def test_target_entropy_is_reached(spark):
    shares = spark.createDataFrame([(0.9,), (0.09,), (0.01,)], "p double")
    exponent = mixing.mixing_exponent(shares, None, 0.8)
    weights = np.array([0.9, 0.09, 0.01]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8, abs=1e-3)


def _digits(text):
    return [int(c) for c in text if c.isdigit()]


def _luhn(text):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(_digits(text)[::-1])) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(_digits(v)) <= 19 and _luhn(v)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(_digits(v)) <= 15),
}


def _spans(text):
    short = (text or "")[:3000] if text and text.startswith("aaa") else text or ""
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in KINDS.items() for m in re.finditer(p, short) if ok(m[0])]


def test_personal_data_equals_plain_expressions(documents, no_documents):
    found = personal_data.find_personal_data(documents).collect()
    assert len(found) == len(TEXTS) + 2
    for r in found:
        spans = _spans(TEXTS[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), r
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s.startswith(k) for s in spans) for k in KINDS]
    masked = personal_data.mask_personal_data(documents)
    assert masked.schema.simpleString() == documents.schema.simpleString()
    texts = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert texts[0] is None and texts[7] == "é😀 mail <EMAIL> now" and texts[4] == TEXTS[4]
    assert not any(_spans(t) for t in texts.values())
    assert personal_data.find_personal_data(no_documents).count() == 0


def test_trusted_contexts_find_other_identifiers(spark):
    # Made-up forms: eight known phone numbers and one identifier of another form after the same words.
    texts = [f"please ring member +1 555 010 {i:04d} soon" for i in range(8)] + ["please ring member QX-77-1802, soon", "room QX-77-1803"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    assert found[8] == "id:19:29" and found[9] == ""


def test_simhash_groups_equal_brute_force(spark, documents, no_documents):
    base = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu " * 12
    texts = {100 + i: base + "nu " * (i % 5) for i in range(20)} | dict(enumerate(TEXTS))
    rows = simhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    prints = {}
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {i: i for i in texts}
    for _ in texts:
        label = {i: min(label[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4) for i in texts}
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        i: (f"{prints[i]:016x}", label[i]) for i in texts}
    assert simhash.near_duplicates(documents).count() == len(TEXTS) + 2
    assert simhash.near_duplicates(no_documents).count() == 0


def test_simhash_groups_are_joined_without_a_broadcast(spark):
    texts = spark.range(50).selectExpr("id AS doc_id", "concat('some words of text number ', id % 10) AS text")
    for found in (simhash.near_duplicates(texts), simhash.one_per_group(texts)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_simhash_cells_are_planned_once_for_all_choices(spark):
    prints = spark.range(100).selectExpr("xxhash64(id) AS fp")
    cells = simhash.grid_cells(prints, 4)
    assert cells.distinct().count() == 35 * 100
    assert cells._jdf.queryExecution().executedPlan().toString().count("xxhash64") <= 2


def test_simhash_links_are_found_in_few_jobs(spark, monkeypatch):
    written = []
    for module in (components, simhash):
        monkeypatch.setattr(module, "materialize", lambda df, job: written.append(job) or materialize(df, job))
    # Made-up fingerprints: 60 groups of a random one and all that differ from it in one bit.
    prints = spark.range(60).selectExpr("xxhash64(id) AS a").selectExpr("a", "explode(sequence(0, 63)) AS bit").selectExpr(
        "a ^ shiftleft(1L, bit) AS fp")
    found = simhash.linked_fingerprints(prints, 4)
    assert found.count() == 60 * 64 and found.select("component").distinct().count() == 60
    assert len(written) <= 16


def test_languages_are_told_for_a_few_texts_at_a_time(spark):
    class Model:
        languages = ["en"]

        def decode(self, features):
            assert len(features) <= 256
            return np.zeros(len(features), dtype=int), np.ones(len(features))

    texts = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    assert language.identify(texts, Model()).where("lang_pred = 'en' AND score = 1").count() == 3000


def test_language_accuracy_on_held_out_documents(spark, sf01, documents):
    found = language.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95
    odd = {r["doc_id"]: r for r in language.identify(documents, language.fit_languages(documents)).collect()}
    assert [odd[i]["lang_pred"] for i in (0, 1, 2, 3, 14)] == ["und", "und", "und", "en", "und"]
    assert {r["lang_pred"] for r in language.identify(documents, None).collect()} == {"und"}
    signs = documents.limit(3).withColumn("text", F.lit("² ½ ① Ⅷ 12_"))
    assert {r["lang_pred"] for r in language.identify(signs, language.fit_languages(documents)).collect()} == {"und"}


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 30):
        code = language.codewords(n)
        gaps = (code.shape[1] - code @ code.T) / 2 + 1000 * np.eye(n)
        assert gaps.min() >= 3


def test_license_places_equal_brute_force(documents, no_documents):
    for r in licenses.scan_licenses(documents).collect():
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[r["doc_id"]] or ""))
        places = {label: [i for i in range(len(words)) if words[i:i + len(p.split())] == p.split()] for p, label in licenses.PHRASES.items()}
        every = sum(places.values(), [])
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (
            len(words), len(every), min(every, default=None), max(every, default=None))
        assert r["base_labels"] == ",".join(sorted(k for k, v in places.items() if v))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        if r["doc_id"] == 12:
            assert r["labels"] == "mit,reserved"
    assert licenses.scan_licenses(no_documents).count() == 0


def test_long_texts_full_of_numbers_are_searched_in_proportion(spark):
    # Made-up texts with tens of thousands of hits each; some hits touch each other.
    forms = ["12 345, ", "1.2.3.4 ", "a@b.cd_", "77+1 555 010 0199 x ", "A1234-77 "]
    texts = {i: form * (150_000 // len(form)) for i, form in enumerate(forms)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    for r in personal_data.find_personal_data(docs).collect():
        expected = ",".join(f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in KINDS.items() if not (k == "email" and r["doc_id"] != 2)
                            for m in re.finditer(p, texts[r["doc_id"]]) if ok(m[0]))
        assert r["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == texts[0] and masked[1] == "<IP> " * 18_750 and masked[2].startswith("<EMAIL><EMAIL>")
    assert masked[3] == "77<PHONE> x " * 7_500
