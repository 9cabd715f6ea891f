"""Operators on text against brute force or known cases. All rows are made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from paysight.llm import archives, duplicates, language, leaks, licences, mixing, personal, quality, samples, vectors

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def texts() -> list:
    """Near copies, repeated rows, nulls, empty and very long texts."""
    base = prose(1, 120)
    rows = [(i, " ".join(prose(i + 10, 60))) for i in range(30)]
    for i in range(12):
        copy = list(base)
        for k in range(i % 4):
            copy[17 * k + i] = f"changed{i}{k}"
        rows.append((100 + i, " ".join(copy)))
    rows += [(200, None), (201, ""), (None, " ".join(base)), (202, "one two"), (203, "One TWO")]
    rows += [(204, " ".join(prose(5, 30_000))), rows[0], (205, "\t \n")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", f"s{k % 3}", None, "clash") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    ids = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    want = sorted((str(i), len(s), ids[g]) for (i, _), s, g in zip(texts, sets, group))
    got = duplicates.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == want


def test_leaks_mark_whole_windows(spark, docs, texts):
    item = texts[3][1].upper().split()[5:20]
    items = [(1, " ".join(item)), (2, None), (3, "one two"), (4, "not there"), (1, " ".join(item))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r.doc_id: r for r in leaks.find_leaks(docs, benchmark).collect()}
    assert {i for i, r in found.items() if r.n_hit} == {3, 202, 203}
    assert found[3].n_hit == 15 and found[3].matches[0].document_word == 5
    assert found[200].n_words == 0 and found[204].n_words == 30_000
    assert leaks.without_leaks(docs, benchmark).count() == len(texts) - 3


def test_mix_comes_near_its_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    assert all(0 <= r.copies <= 3 for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))


def test_sources_with_long_documents_meet_their_targets(spark, monkeypatch):
    random_ = random.Random(8)
    sizes = [(f"s{k % 6}", random_.choice([3, 40, 90, 300])) for k in range(900)]
    sizes += [(f"s{k}", 5_000) for k in range(6)] + [(None, 700), (None, 20), (None, 0)]
    rows = [(k, " ".join(["w"] * n), source) for k, (source, n) in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for group_rows in (mixing.GROUP_ROWS, 300):  # one group a source, then a tree of groups
        monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
        taken, target = {}, {}
        for r in mixing.mix_sources(docs).collect():
            taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
            target[r.source] = r.target
        assert all(abs(taken[s] - target[s]) <= 40 for s in target), (taken, target)


def test_copies_keep_their_sum_and_expectation():
    sizes, wanted = np.array([8.0, 5, 4, 3, 1]), np.array([0.5, 1.3, 0.2, 2.6, 0.9])
    random_ = np.random.default_rng(1)
    total = np.zeros(5)
    for _ in range(4_000):
        copies, rest = mixing.settle_copies(sizes, wanted, random_.random(5))
        assert ((copies >= 0) & (copies <= 3)).all()
        assert (sizes[:-1] * copies).sum() + rest * sizes[-1] == pytest.approx((sizes * wanted).sum())
        total += [*copies, rest]
    assert np.abs(total[:2] / 4_000 - wanted[:2]).max() < 0.05


def test_personal_data_is_found_and_redacted(spark):
    text = "é a.b@mail.example.com, 10.0.0.7 and 999.1.1.1; 4111 1111 1111 1111 or +1 (555) 010-9999"
    rows = [(1, text, 90), (2, None, None), (3, "", 0), (3, "\u0001 x@y.z \u0001", 9)]
    rows = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    model = personal.Trees([], [], 2.0)
    found = personal.find_personal_data(rows, model).orderBy("doc_id").collect()
    kinds = [(s.kind, text[s.begin : s.end]) for s in found[0].base]
    assert kinds == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.7"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    clean = {r.text for r in personal.redacted(rows, model).collect()}
    assert clean == {"é <email>, <ip> and 999.1.1.1; <card> or <phone>", None, "", "\u0001 <email> \u0001"}


def test_national_phones_and_short_cards_are_learned(spark):
    # Made-up numbers; the cards are issuers' public test numbers.
    random_ = random.Random(0)
    rows = []
    for k in range(300):
        order = random_.randrange(10**10, 10**11)
        rows.append((k, f"Ring (555) 010-{k:04}, +1 555 010 {k:04} or tel: 5550{k:04}; order {order}, paid by 378282246310005"))
    rows += [(900, "ours is 020 7946 0018, since 2024-01-10 12"), (901, "card 30569309025904 or item 378282246310006")]
    rows = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in personal.redacted(rows, personal.span_model(rows)).collect()}
    order = rows.filter("doc_id = 7").first().text.split("order ")[1].split(",")[0]
    assert found[7] == f"Ring <number>, <phone> or tel: <number>; order {order}, paid by <number>"
    assert found[900] == "ours is <number>, since 2024-01-10 12"
    assert found[901] == "card <number> or item 378282246310006"


def test_vectors_match_all_pairs(spark):
    random_ = np.random.default_rng(3)
    points = random_.normal(size=(60, 16))
    points = np.concatenate([points, points[:20] + 0.05 * random_.normal(size=(20, 16)), points[:3]])
    rows = [(i, [float(x) for x in p], i % 2) for i, p in enumerate(points)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    unit = points.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    same = np.arange(len(unit)) % 2
    links = ((unit @ unit.T >= 0.93) & (same[:, None] == same)).sum(axis=1) - 1
    found = vectors.near_vectors(frame).collect()
    got = {r.vec_id: r.n_links for r in found}
    assert got == {**dict(enumerate(links.tolist())), 900: 0, 901: 0, 902: 0, 903: 0}
    near = (unit @ unit.T >= 0.93) & (same[:, None] == same)
    lowest = np.arange(len(unit))
    for _ in unit:
        lowest = np.where(near, lowest, len(unit)).min(axis=1)
    groups = {r.vec_id: r.component_id for r in found if r.vec_id < 900}
    assert groups == dict(enumerate(lowest.tolist()))


def test_archives_return_every_page(spark, tmp_path):
    large = "<p>ü</p>" * 300
    rows = [(1, "u", large), (2, None, large), (3, "u", None), (4, "u", "x"), (5, "u", "x"), (None, "u", large)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    archives.write_archives(archives.with_revisits(pages), str(tmp_path / "a"))
    got = {r.page_id: r for r in archives.read_archives(spark, str(tmp_path / "a")).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, None: 2}
    assert bytes(got[2].payload).decode() == large
    assert got[1].payload_digest == hashlib.sha1(large.encode()).hexdigest()


def test_broken_archives_are_refused():
    data = archives.archive_bytes([b"WARC/1.1\r\n\r\n" * 5] * 3)
    assert len(list(archives.read_archive(data))) == 3
    with pytest.raises(ValueError):
        list(archives.read_archive(data[:-3]))
    with pytest.raises(ValueError):
        archives.parse_record(b"WARC/1.1\r\nWARC-Record-ID: x\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n")


def test_licence_phrases_are_whole_words(spark):
    rows = [(1, "Released under the MIT License. mit, license"), (2, "permit license"), (3, None)]
    rows = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: (r.places, r.labels) for r in licences.find_licences(rows).collect()}
    assert found == {1: ([3, 5], ["mit"]), 2: ([], []), 3: ([], [])}


def test_mixed_text_splits_into_spans(spark):
    texts = ["the cat and the dog went with them"] * 5 + ["der hund und die katze ging mit ihnen"] * 5
    counts = [language.count_features(pa.array(x, pa.large_string())) for x in (texts[:5], texts[5:])]
    model = language.fit(dict(zip(("en", "de"), counts)))
    rows = [(1, texts[0]), (2, f"{texts[0]} {texts[0]} {texts[9]}"), (3, "12 34"), (4, None), (5, "жук")]
    rows = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in language.label_languages(rows, model).collect()}
    assert [found[i].language for i in (1, 2, 3, 4)] == ["en", "en", "und", "und"]
    assert (found[1].n_spans, found[2].n_spans, found[4].score) == (1, 2, 0.0)


def test_rare_languages_are_learned(spark):
    rows = [(k, f"the cat {k}", "en") for k in range(900)] + [(None, "der hund", "de"), (901, "le chat", "fr")]
    rows = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert language.language_model(rows, 20).languages == ["de", "en", "fr"]
    long = spark.createDataFrame([(1, "жук и кот " * 9_000, "ru")], rows.schema)
    assert language.language_model(rows.union(long), 20).languages == ["de", "en", "fr", "ru"]
    some = samples.sample_of_each(rows, "lang", ["doc_id", "text"], 20)
    assert {r.lang: r["count"] for r in some.groupBy("lang").count().collect()} == {"de": 1, "en": 20, "fr": 1}


def test_more_languages_than_a_byte_counts():
    scores = np.full((3, 300), -1000.0)
    scores[[0, 1, 2], [299, 299, 280]] = 0
    assert language.best_languages(scores, np.array([0, 3]), 8.0).tolist() == [299, 299, 280]


def test_samples_are_bounded_without_ids(spark):
    rows = [(None, f"text {k}") for k in range(1000)] + [(None, "equal")] * 1000
    rows = spark.createDataFrame(rows, "doc_id bigint, text string")
    for some in (rows, rows.filter("text = 'equal'"), rows.filter("text != 'equal'")):
        assert samples.bounded_sample(some, ["doc_id", "text"], 100).count() == 100
    assert samples.bounded_sample(rows, ["doc_id", "text"], 2000).count() == 2000


def test_positive_unlabelled_learning_separates():
    random_ = np.random.default_rng(0)
    good, bad = random_.normal(2, 1, (900, 3)), random_.normal(-2, 1, (300, 3))
    model = quality.fit(good[:300], np.concatenate([good[300:], bad]), 2 / 3)
    assert (model.score(good) > 0.7).mean() > 0.9 and (model.score(bad) < 0.7).mean() > 0.9


def test_empty_tables_have_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert duplicates.near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert leaks.find_leaks(none, benchmark).count() == 0
    assert personal.redacted(none, personal.span_model(none)).count() == 0
    assert corpus_pipeline.known_language(spark, none, "").count() == 0
