"""Personal data in long texts against a plain search. All data is made up for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from paysight.llm import personal

PIECES = [
    "a.b@mail.example.com", "x@y", "10.0.0.7", "999.1.1.1", "4111 1111 1111 1111", "4111 1111 1111 1112",
    "+1 (555) 010-9999", "+12", "12-34", "é", "word", "日本", "5555555555554444", "0.0.0.0.1", "+44 20 7946 0018",
]
ALL = personal.Trees([1.0], [1.0], 0.5)  # accepts every proposed span


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    """Leftmost matches that don't overlap, by kind, then those that pass their checks."""
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
    }
    return [
        (kind, m.start(), m.end())
        for kind, (pattern, valid) in kinds.items()
        for m in re.finditer(pattern, text)
        if valid(m[0], re.sub("[^0-9]", "", m[0]))
    ]


def test_base_spans_match_a_plain_search(spark):
    random_ = random.Random(3)
    texts = ["".join(random_.choice(PIECES) + random_.choice([" ", ", ", ";", "\n"]) for _ in range(n)) for n in (0, 1, 9, 60, 3_000)]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id bigint, text string")
    for r in personal.find_personal_data(rows, personal.Trees([], [], 2.0)).collect():
        assert [(s.kind, s.begin, s.end) for s in r.base] == plain_spans(texts[r.doc_id])


def test_accepted_spans_are_apart_and_redacted(spark):
    random_ = random.Random(5)
    text = " ".join(random_.choice([*PIECES, "tok_" + "a1" * 1_500, "555 010 9999"]) for _ in range(900))
    rows = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    found = personal.find_personal_data(rows, ALL).first()
    base, added = ([(s.begin, s.end) for s in spans] for spans in (found.base, found.added))
    assert added and not any(a < d and c < b for a, b in added for c, d in base)
    assert not any(a >= c and b <= d for a, b in added for c, d in added if (a, b) != (c, d))
    want, at = [], 0
    for begin, end, kind in sorted((s.begin, s.end, s.kind) for s in found.base + found.added):
        want.append(text[at:begin] + (f"<{kind}>" if begin >= at else ""))
        at = max(at, end)
    assert personal.redacted(rows, ALL).first().text == "".join(want) + text[at:]


def test_a_long_text_of_numbers_takes_seconds(spark):
    numbers = ("123 45, " * 15_000) + ("555 010 9999, " * 5_000)
    rows = spark.createDataFrame([(1, numbers)], "doc_id bigint, text string")
    begin = time.monotonic()
    text = personal.redacted(rows, ALL).select(F.right("text", F.lit(20))).first()[0]
    assert text.endswith("<number>, <number>, ") and time.monotonic() - begin < 60


def test_the_trees_learn_from_all_documents(spark):
    """The only phone numbers, made up, are in the documents that come last by their hash."""
    code = F.xxhash64("doc_id", "text") / 2.0**63
    phones = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("call 555 010 9999 now").alias("text"))
    others = spark.range(20_000, 80_000).select(F.col("id").alias("doc_id"), F.lit("order 12345678901 sent").alias("text"))
    model = personal.span_model(phones.filter(code > 0.95).union(others.filter(code < 0.95)))
    assert model.trees and model.threshold <= 1
